-- Every delivered record, with its day.
SELECT topic, record_time::DATE AS record_date, log_partition, log_offset, record_key, record_time,
    record_value, coalesce(len(headers), 0)::INTEGER AS header_count
FROM wire_records
