-- Each archived record once, numbered without gaps within its partition.
WITH records AS (
    SELECT DISTINCT * FROM wire_records
)
SELECT topic, log_partition, log_offset,
    row_number() OVER (PARTITION BY topic, log_partition ORDER BY log_offset) - 1 AS target_offset,
    record_key, record_time, record_value, coalesce(len(headers), 0)::INTEGER AS header_count
FROM records
