-- Each key's last record, unless it is a tombstone.
WITH candidates AS (
    SELECT * FROM telemetry_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key, log_partition ORDER BY log_offset DESC) = 1
), last_records AS (
    SELECT *, count(*) OVER (PARTITION BY record_key) AS partition_count FROM candidates
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY record_time DESC, log_partition DESC) = 1
)
SELECT record_key, log_partition, log_offset, record_time, device_id, temperature, humidity, partition_count
FROM last_records
WHERE temperature IS NOT NULL
