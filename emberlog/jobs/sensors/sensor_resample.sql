-- Each sensor's last temperature at every full hour, if it is less than six hours old.
WITH carried AS (
    SELECT *, date_trunc('hour', read_time) + to_hours(unnest(range(7))) AS grid_time
    FROM sensor_readings
    WHERE isfinite(temperature)
)
SELECT sensor_id, grid_time, read_time, temperature
FROM carried
WHERE read_time <= grid_time AND read_time > grid_time - INTERVAL 6 HOUR
QUALIFY row_number() OVER (PARTITION BY sensor_id, grid_time ORDER BY read_time DESC, temperature DESC) = 1
