-- Each reading above the threshold of its current device.
WITH readings AS (
    SELECT * FROM telemetry_log WHERE record_key IS NOT NULL AND temperature IS NOT NULL
), devices AS (
    SELECT * FROM device_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) = 1
        AND temperature_threshold IS NOT NULL
)
SELECT r.log_partition, r.log_offset, r.record_key, r.device_id, temperature, temperature_threshold,
    temperature::BIGINT - temperature_threshold AS excess,
    CASE WHEN excess >= 5 THEN 'HIGH' ELSE 'WARNING' END AS alert_level,
    r.record_time::TIMESTAMP AS alert_timestamp
FROM readings r JOIN devices USING (record_key)
WHERE temperature > temperature_threshold
