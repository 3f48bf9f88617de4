-- Each key's readings, split at pauses of over five minutes.
WITH readings AS (
    SELECT * FROM telemetry_log WHERE record_key IS NOT NULL AND temperature IS NOT NULL
), marked AS (
    SELECT *,
        record_time > lag(record_time) OVER (PARTITION BY record_key ORDER BY record_time)
            + INTERVAL 5 MINUTE AS opens
    FROM readings
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY record_key ORDER BY record_time) AS session_no
    FROM marked
)
SELECT record_key, min(record_time) AS first_time, max(record_time) AS last_time,
    count(*) AS readings, max(temperature) AS max_temperature
FROM numbered
GROUP BY record_key, session_no
