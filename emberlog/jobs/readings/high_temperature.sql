-- Every record of 30 degrees or more.
SELECT log_partition, log_offset, record_key, record_time, device_id, temperature
FROM telemetry_log
WHERE temperature >= 30
