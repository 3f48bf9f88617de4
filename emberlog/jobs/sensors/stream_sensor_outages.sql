-- Each reading that is followed by over three hours of silence.
WITH pauses AS (
    SELECT sensor_id, read_time AS last_seen,
        lead(read_time) OVER (PARTITION BY sensor_id ORDER BY read_time) AS back_at,
        epoch_us(coalesce(back_at, max(read_time) OVER ())) - epoch_us(read_time) AS silent_micros
    FROM sensor_readings
    GROUP BY sensor_id, read_time
)
SELECT sensor_id, last_seen, back_at, silent_micros // 1_000_000 AS silent_seconds
FROM pauses
WHERE silent_micros > 3 * 3_600_000_000
