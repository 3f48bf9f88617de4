-- Each key's last change, unless it is a delete.
WITH devices AS (
    SELECT * FROM device_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) = 1
        AND temperature_threshold IS NOT NULL
)
SELECT record_key, log_offset, record_time, device_id,
    serial, firmware, model, temperature_threshold, latitude, longitude
FROM devices
