-- The alerts that thresholds shifted by -5 to 5 degrees would raise.
WITH readings AS (
    SELECT * FROM telemetry_log WHERE record_key IS NOT NULL AND temperature IS NOT NULL
), devices AS (
    SELECT * FROM device_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) = 1
        AND temperature_threshold IS NOT NULL
), tried AS (
    SELECT record_key, temperature::BIGINT - temperature_threshold AS excess, unnest(range(-5, 6)) AS shift
    FROM readings JOIN devices USING (record_key)
)
SELECT shift::INTEGER AS threshold_shift,
    count(*) FILTER (excess - shift BETWEEN 1 AND 4) AS warnings,
    count(*) FILTER (excess - shift >= 5) AS highs,
    count(DISTINCT record_key) FILTER (excess > shift) AS devices
FROM range(-5, 6) AS shifts (shift) LEFT JOIN tried USING (shift)
GROUP BY shift
