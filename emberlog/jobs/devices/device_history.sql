-- Each distinct state of each device, with its period of validity.
WITH turning_points AS (
    SELECT *, struct_pack(serial, firmware, model, temperature_threshold, latitude, longitude) AS state
    FROM device_log
    WHERE record_key IS NOT NULL
    QUALIFY temperature_threshold IS NULL
        OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY record_key ORDER BY record_time, log_offset)
)
SELECT record_key, (count(temperature_threshold) OVER in_order)::INTEGER AS version_no,
    record_time AS valid_from, lead(record_time) OVER in_order AS valid_to,
    serial, firmware, model, temperature_threshold, latitude, longitude
FROM turning_points
WINDOW in_order AS (PARTITION BY record_key ORDER BY record_time, log_offset)
QUALIFY temperature_threshold IS NOT NULL
