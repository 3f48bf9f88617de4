-- The unread records of each group in each partition.
WITH positions AS (
    SELECT * FROM consumer_commits
    QUALIFY row_number() OVER (PARTITION BY group_name, log_partition ORDER BY commit_no DESC) = 1
), offered AS (
    SELECT *, unnest((SELECT list(DISTINCT group_name) FROM consumer_commits)) AS group_name
    FROM telemetry_log
), compared AS (
    SELECT *, next_offset IS NULL OR log_offset >= next_offset AS unread
    FROM offered LEFT JOIN positions USING (group_name, log_partition)
)
SELECT group_name, log_partition, next_offset, max(log_offset) + 1 AS end_offset,
    count(*) FILTER (unread) AS unread_records, min(record_time) FILTER (unread) AS oldest_unread
FROM compared
GROUP BY group_name, log_partition, next_offset
