-- The ten keys with the most minutes at 30 degrees or more, per day.
WITH readings AS (
    SELECT * FROM telemetry_log WHERE record_key IS NOT NULL AND temperature IS NOT NULL
), days AS (
    SELECT record_time::DATE AS reading_date, record_key,
        count(DISTINCT date_trunc('minute', record_time)) FILTER (temperature >= 30) AS hot_minutes,
        max(temperature) AS max_temperature
    FROM readings
    GROUP BY ALL
)
SELECT reading_date,
    row_number() OVER (
        PARTITION BY reading_date ORDER BY hot_minutes DESC, max_temperature DESC, record_key
    )::INTEGER AS place,
    record_key, hot_minutes, max_temperature
FROM days
WHERE hot_minutes > 0
QUALIFY place <= 10
