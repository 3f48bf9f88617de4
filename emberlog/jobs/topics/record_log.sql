-- Each telemetry record as a line of text.
SELECT log_partition, log_offset,
    'partition:' || log_partition || ' offset:' || log_offset
    || ' timestamp:' || floor(epoch_us(record_time) * 0.001)::BIGINT
    || ' key:' || coalesce(record_key, 'null')
    || ' value:' || coalesce(
        '{"id": ' || coalesce(device_id::VARCHAR, 'null') || ', "temperature": ' || temperature || '}', 'null'
    ) AS log_line
FROM telemetry_log
