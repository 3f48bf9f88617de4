-- Records and filled fields per day and schema version.
WITH records AS (
    SELECT *, record_time::DATE AS record_date FROM telemetry_log WHERE temperature IS NOT NULL
)
SELECT record_date, schema_version, count(*) AS records, count(DISTINCT record_key) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY record_date) AS day_share,
    count(humidity) AS with_humidity, count(read_at) AS with_read_at,
    count(*) FILTER (year(read_at) = 1970) AS read_at_in_1970
FROM records
GROUP BY record_date, schema_version
