"""Data sources and sinks: the CDC log, the lake, stored tables and the catalog."""
