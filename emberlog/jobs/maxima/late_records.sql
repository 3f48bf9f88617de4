-- The readings that came after their window closed.
WITH timed AS (
    SELECT *,
        date_trunc('minute', record_time) AS window_start,
        max(record_time) OVER (
            PARTITION BY log_partition ORDER BY log_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS stream_time
    FROM telemetry_log
    WHERE record_key IS NOT NULL AND temperature IS NOT NULL
)
SELECT log_partition, log_offset, record_key, record_time, temperature, window_start, stream_time
FROM timed
WHERE window_start + INTERVAL 24 HOUR <= stream_time
