-- The maximum of a key's minute in its partition, after each reading.
WITH readings AS (
    SELECT * FROM telemetry_log WHERE record_key IS NOT NULL AND temperature IS NOT NULL
)
SELECT log_partition, log_offset, record_key, date_trunc('minute', record_time) AS window_start,
    greatest(0, max(temperature) OVER (
        PARTITION BY record_key, date_trunc('minute', record_time), log_partition ORDER BY log_offset
    )) AS running_max
FROM readings
