-- Double deliveries, gaps and disorder per archived partition.
WITH records AS (
    SELECT topic, log_partition, log_offset, record_time, record_key, record_value, count(*) AS copies,
        lag(log_offset) OVER in_order AS previous_offset, max(record_time) OVER in_order AS newest
    FROM wire_records
    GROUP BY topic, log_partition, log_offset, record_time, record_key, record_value
    WINDOW in_order AS (PARTITION BY topic, log_partition ORDER BY log_offset)
)
SELECT topic, log_partition, count(*) AS records, sum(copies - 1)::BIGINT AS extra_copies,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    count(*) FILTER (log_offset > previous_offset + 1) AS gaps,
    count(*) FILTER (record_time < newest) AS out_of_order,
    count(*) - count(record_value) AS tombstones, count(*) - count(record_key) AS keyless
FROM records
GROUP BY topic, log_partition
