SELECT * FROM text_overlaps WHERE similarity >= 0.6
