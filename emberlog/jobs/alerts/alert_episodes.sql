-- Runs of consecutive readings above the current device's threshold.
WITH readings AS (
    SELECT * FROM telemetry_log WHERE record_key IS NOT NULL AND temperature IS NOT NULL
), devices AS (
    SELECT * FROM device_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) = 1
        AND temperature_threshold IS NOT NULL
), compared AS (
    SELECT record_key, r.record_time, temperature::BIGINT - temperature_threshold AS excess,
        row_number() OVER in_order AS reading_no, lead(r.record_time) OVER in_order AS next_time
    FROM readings r JOIN devices USING (record_key)
    WINDOW in_order AS (PARTITION BY record_key ORDER BY r.record_time, r.log_partition, r.log_offset)
), runs AS (
    SELECT *, reading_no - row_number() OVER (PARTITION BY record_key ORDER BY reading_no) AS run
    FROM compared
    WHERE excess > 0
)
SELECT record_key, row_number() OVER (PARTITION BY record_key ORDER BY run) AS episode_no,
    min(record_time) AS first_time, max(record_time) AS last_time, count(*) AS readings,
    max(excess) AS peak_excess, CASE WHEN max(excess) >= 5 THEN 'HIGH' ELSE 'WARNING' END AS alert_level,
    last(next_time ORDER BY reading_no) AS recovered_at
FROM runs
GROUP BY record_key, run
