-- The readings and windows that each grace period would cost.
WITH timed AS (
    SELECT *,
        date_trunc('minute', record_time) AS window_start,
        max(record_time) OVER (
            PARTITION BY log_partition ORDER BY log_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS stream_time
    FROM telemetry_log
    WHERE record_key IS NOT NULL AND temperature IS NOT NULL
), graces AS (
    SELECT unnest([0, 1, 10, 60, 360, 1439]) AS grace_minutes
), tried AS (
    SELECT *, unnest((SELECT list(grace_minutes) FROM graces)) AS grace_minutes FROM timed
), compared AS (
    SELECT *, coalesce(window_start + to_minutes(1 + grace_minutes) <= stream_time, false) AS late FROM tried
), windows AS (
    SELECT grace_minutes, count(*) FILTER (late) AS dropped,
        max(temperature) AS true_max, max(temperature) FILTER (NOT late) AS kept_max
    FROM compared
    GROUP BY grace_minutes, record_key, window_start
)
SELECT grace_minutes, coalesce(sum(dropped), 0)::BIGINT AS dropped_readings,
    count(true_max) FILTER (kept_max IS NULL) AS lost_windows,
    count(kept_max) FILTER (greatest(0, kept_max) < greatest(0, true_max)) AS wrong_windows
FROM graces LEFT JOIN windows USING (grace_minutes)
GROUP BY grace_minutes
