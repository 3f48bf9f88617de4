-- The records that each sending client writes under each schema version.
SELECT try(decode([header.value FOR header IN headers IF header.key = 'client'][-1])) AS client,
    schema_version, count(*) AS records, count(DISTINCT record_key) AS devices,
    min(record_time) AS first_time, max(record_time) AS last_time
FROM telemetry_log
WHERE temperature IS NOT NULL
GROUP BY ALL
