-- The maximum per key and minute, without readings that came after their window closed.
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
SELECT record_key, window_start, greatest(0, max(temperature))::VARCHAR AS max_text
FROM timed
WHERE stream_time IS NULL OR window_start + INTERVAL 24 HOUR > stream_time
GROUP BY record_key, window_start
