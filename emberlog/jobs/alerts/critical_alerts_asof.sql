-- Each reading above the threshold in force at its own time.
WITH readings AS (
    SELECT * FROM telemetry_log WHERE record_key IS NOT NULL AND temperature IS NOT NULL
), versions AS (
    SELECT * FROM device_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key, record_time ORDER BY log_offset DESC) = 1
)
SELECT r.log_partition, r.log_offset, r.record_key, r.device_id, temperature, temperature_threshold,
    temperature::BIGINT - temperature_threshold AS excess,
    CASE WHEN excess >= 5 THEN 'HIGH' ELSE 'WARNING' END AS alert_level,
    r.record_time::TIMESTAMP AS alert_timestamp, v.log_offset AS device_offset
FROM readings r ASOF JOIN versions v ON r.record_key = v.record_key AND r.record_time >= v.record_time
WHERE temperature > temperature_threshold
