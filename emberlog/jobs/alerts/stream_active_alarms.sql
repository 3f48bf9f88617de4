WITH candidates AS (
    SELECT * FROM telemetry_log WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key, log_partition ORDER BY log_offset DESC) = 1
), readings AS (
    SELECT record_key, record_time, temperature FROM candidates
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY record_time DESC, log_partition DESC) = 1
), devices AS (
    SELECT record_key, serial, model, temperature_threshold FROM device_log
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) = 1
)
SELECT *, temperature::BIGINT - temperature_threshold AS excess,
       CASE WHEN excess >= 5 THEN 'HIGH' ELSE 'WARNING' END AS alert_level
FROM readings JOIN devices USING (record_key)
WHERE temperature > temperature_threshold
