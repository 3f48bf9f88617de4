-- The readings in the hour from each device update on.
WITH readings AS (
    SELECT * FROM telemetry_log WHERE record_key IS NOT NULL AND temperature IS NOT NULL
)
SELECT d.log_offset AS device_offset, d.record_key, d.record_time AS update_time, d.firmware,
    count(temperature) AS readings, count(*) FILTER (temperature > temperature_threshold) AS alerts,
    max(temperature) AS max_temperature
FROM device_log d
LEFT JOIN readings r ON r.record_key = d.record_key
    AND r.record_time >= d.record_time AND r.record_time < d.record_time + INTERVAL 1 HOUR
WHERE d.record_key IS NOT NULL AND temperature_threshold IS NOT NULL
GROUP BY ALL
