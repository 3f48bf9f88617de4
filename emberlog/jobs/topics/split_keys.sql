-- The keys whose records lie in more than one partition.
WITH shares AS (
    SELECT record_key, log_partition, count(*) AS records
    FROM telemetry_log
    WHERE record_key IS NOT NULL
    GROUP BY ALL
)
SELECT record_key, count(*) AS partitions, sum(records)::BIGINT AS records,
    last(log_partition ORDER BY records, log_partition) AS main_partition,
    (sum(records) - max(records))::BIGINT AS stray_records
FROM shares
GROUP BY record_key
HAVING count(*) > 1
