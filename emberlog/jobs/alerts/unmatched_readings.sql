-- The readings without a device in force at their time.
WITH versions AS (
    SELECT * FROM device_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key, record_time ORDER BY log_offset DESC) = 1
)
SELECT r.log_partition, r.log_offset, r.record_key, r.record_time, r.device_id, r.temperature,
    CASE
        WHEN r.record_key IS NULL THEN 'no_key'
        WHEN r.record_key NOT IN (SELECT record_key FROM versions) THEN 'unknown'
        WHEN v.record_key IS NULL THEN 'not_yet_registered'
        ELSE 'deleted'
    END AS reason
FROM telemetry_log r
ASOF LEFT JOIN versions v ON r.record_key = v.record_key AND r.record_time >= v.record_time
WHERE r.temperature IS NOT NULL AND v.temperature_threshold IS NULL
