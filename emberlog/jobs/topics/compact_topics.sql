-- Each key's last record per topic and partition, unless it is a tombstone.
WITH records AS (
    SELECT DISTINCT * FROM wire_records
)
SELECT topic, log_partition, record_key, log_offset, record_time, record_value,
    count(*) OVER same_key - 1 AS superseded
FROM records
WHERE record_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, log_partition, record_key)
QUALIFY log_offset = max(log_offset) OVER same_key AND record_value IS NOT NULL
