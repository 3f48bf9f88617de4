-- Five-minute windows per key, one starting at every minute.
WITH readings AS (
    SELECT * FROM telemetry_log WHERE record_key IS NOT NULL AND temperature IS NOT NULL
), placed AS (
    SELECT *, date_trunc('minute', record_time) - to_minutes(unnest(range(5))) AS window_start FROM readings
)
SELECT record_key, window_start, count(*) AS readings, avg(temperature) AS mean_temperature,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM placed
GROUP BY record_key, window_start
