-- The keys with at least 1% of their partition's keyed records.
SELECT log_partition, record_key,
    (sum(count(*)) OVER (PARTITION BY log_partition))::BIGINT AS partition_records, count(*) AS key_records
FROM telemetry_log
WHERE record_key IS NOT NULL
GROUP BY log_partition, record_key
QUALIFY key_records * 100 >= partition_records
