-- The maximum per key and minute over all readings.
WITH readings AS (
    SELECT * FROM telemetry_log WHERE record_key IS NOT NULL AND temperature IS NOT NULL
)
SELECT record_key, date_trunc('minute', record_time) AS window_start,
    date_trunc('minute', record_time) + INTERVAL 1 MINUTE AS window_end,
    count(*) AS readings, greatest(0, max(temperature)) AS max_temperature, max(temperature) AS true_max
FROM readings
GROUP BY ALL
