-- Readings per day and one-degree cell, by where the device stood at the time.
WITH readings AS (
    SELECT * FROM telemetry_log WHERE record_key IS NOT NULL AND temperature IS NOT NULL
), versions AS (
    SELECT * FROM device_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key, record_time ORDER BY log_offset DESC) = 1
)
SELECT r.record_time::DATE AS reading_date,
    floor(latitude)::INTEGER AS cell_lat, floor(longitude)::INTEGER AS cell_lon,
    count(DISTINCT r.record_key) AS devices, count(*) AS readings,
    count(*) FILTER (temperature > temperature_threshold) AS alerts,
    avg(temperature) AS mean_temperature, max(temperature) AS max_temperature
FROM readings r ASOF JOIN versions v ON r.record_key = v.record_key AND r.record_time >= v.record_time
WHERE temperature_threshold IS NOT NULL
    AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
GROUP BY ALL
