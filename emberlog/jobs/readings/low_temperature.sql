-- Every keyed record below 30 degrees.
SELECT log_partition, log_offset, record_key, record_time, device_id, temperature
FROM telemetry_log
WHERE record_key IS NOT NULL AND temperature < 30
