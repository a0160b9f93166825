SELECT *, greatest(committed_offset, low_offset) AS cutoff, taken_at = max(taken_at) OVER () AS is_latest
FROM offset_snapshots
WHERE consumer_group = 's3-archiver'
