-- The distinct readings.
SELECT DISTINCT record_key, record_time, device_id, temperature, humidity, read_at
FROM telemetry_log
WHERE temperature IS NOT NULL
