-- Connected groups of map cells that hold an overheating device.
WITH RECURSIVE devices AS (
    SELECT * FROM device_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) = 1
        AND temperature_threshold IS NOT NULL
), cells AS (
    SELECT floor(latitude * 100)::INTEGER AS cell_lat, floor(longitude * 100)::INTEGER AS cell_lon,
        count(*) AS hot_devices
    FROM devices d
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
        AND EXISTS (
            FROM telemetry_log WHERE record_key = d.record_key AND temperature > temperature_threshold
        )
    GROUP BY ALL
), reached AS (
    SELECT cell_lat, cell_lon, hot_devices, cell_lat AS lat, cell_lon AS lon, hot_devices AS devices_there
    FROM cells
    UNION
    SELECT r.cell_lat, r.cell_lon, r.hot_devices, c.cell_lat, c.cell_lon, c.hot_devices
    FROM reached r
    JOIN cells c ON c.cell_lat BETWEEN r.lat - 1 AND r.lat + 1 AND c.cell_lon BETWEEN r.lon - 1 AND r.lon + 1
)
SELECT cell_lat, cell_lon, hot_devices, min(lat) AS zone_lat, first(lon ORDER BY lat, lon) AS zone_lon,
    count(*) AS zone_cells, sum(devices_there)::BIGINT AS zone_devices
FROM reached
GROUP BY cell_lat, cell_lon, hot_devices
