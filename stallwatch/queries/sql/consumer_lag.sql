SELECT taken_at, consumer_group, sum(behind)::BIGINT AS total_lag, max(behind) AS max_partition_lag,
    count(*) AS partition_count
FROM (SELECT *, high_offset - greatest(committed_offset, low_offset) AS behind FROM offset_snapshots)
GROUP BY taken_at, consumer_group
