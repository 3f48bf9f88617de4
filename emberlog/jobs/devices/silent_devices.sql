-- Current devices without a reading in the 24 hours before the newest one.
WITH readings AS (
    SELECT * FROM telemetry_log WHERE record_key IS NOT NULL AND temperature IS NOT NULL
), devices AS (
    SELECT * FROM device_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) = 1
        AND temperature_threshold IS NOT NULL
), seen AS (
    SELECT record_key, serial, model, max(r.record_time) AS last_seen,
        epoch_us((SELECT max(record_time) FROM readings)) - epoch_us(last_seen) AS silent_micros
    FROM devices LEFT JOIN readings r USING (record_key)
    GROUP BY record_key, serial, model
)
SELECT record_key, serial, model, last_seen, silent_micros // 3_600_000_000 AS silent_hours
FROM seen
WHERE last_seen IS NULL OR silent_micros > 24 * 3_600_000_000
