-- Each keyed record as an upsert or delete of the below-30 table.
WITH updates AS (
    SELECT *, CASE WHEN temperature < 30 THEN temperature END AS new_temperature
    FROM telemetry_log
    WHERE record_key IS NOT NULL
)
SELECT log_partition, log_offset, record_key,
    CASE WHEN new_temperature IS NULL THEN 'delete' ELSE 'upsert' END AS change_kind,
    lag(new_temperature) OVER (PARTITION BY record_key, log_partition ORDER BY log_offset) AS old_temperature,
    new_temperature
FROM updates
