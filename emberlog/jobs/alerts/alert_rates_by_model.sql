-- Alert rates per model and firmware, per model, and overall.
WITH readings AS (
    SELECT * FROM telemetry_log WHERE record_key IS NOT NULL AND temperature IS NOT NULL
), devices AS (
    SELECT * FROM device_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) = 1
        AND temperature_threshold IS NOT NULL
), compared AS (
    SELECT record_key, model, firmware, temperature::BIGINT - temperature_threshold AS excess
    FROM readings JOIN devices USING (record_key)
)
SELECT CASE grouping(model, firmware) WHEN 0 THEN 'firmware' WHEN 1 THEN 'model' ELSE 'all' END AS grain,
    model, firmware, count(DISTINCT record_key) AS devices, count(*) AS readings,
    count(*) FILTER (excess BETWEEN 1 AND 4) AS warnings, count(*) FILTER (excess >= 5) AS highs,
    count(*) FILTER (excess > 0) / count(*) AS alert_rate
FROM compared
GROUP BY ROLLUP (model, firmware)
HAVING count(*) > 0
