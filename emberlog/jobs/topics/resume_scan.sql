-- The records that the group billing-eu has yet to read.
WITH positions AS (
    SELECT * FROM consumer_commits
    WHERE group_name = 'billing-eu'
    QUALIFY row_number() OVER (PARTITION BY group_name, log_partition ORDER BY commit_no DESC) = 1
)
SELECT log_partition, log_offset, record_key, record_time, device_id, temperature
FROM telemetry_log LEFT JOIN positions USING (log_partition)
WHERE next_offset IS NULL OR log_offset >= next_offset
