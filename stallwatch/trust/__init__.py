"""Trust signals shared by the streaming detector and the batch investigations."""
