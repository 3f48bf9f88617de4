-- The metadata of each archived record.
WITH records AS (
    SELECT DISTINCT * FROM wire_records
)
SELECT topic, log_partition, log_offset, record_key,
    floor(epoch_us(record_time) * 0.001)::BIGINT AS time_millis,
    octet_length(record_value)::INTEGER AS value_bytes, coalesce(len(headers), 0)::INTEGER AS header_count,
    try(decode([header.value FOR header IN headers IF header.key = 'client'][-1])) AS client
FROM records
