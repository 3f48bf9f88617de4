WITH changes AS (
    SELECT record_key, record_time, log_offset, temperature_threshold,
           max(record_time) OVER (ORDER BY log_offset) AS arrived_at
    FROM device_log
), thresholds AS (
    SELECT t.log_partition, t.log_offset, t.record_key, t.record_time, t.temperature,
           last(c.temperature_threshold ORDER BY c.record_time, c.log_offset)
               FILTER (c.arrived_at <= t.record_time) AS first_threshold,
           last(c.temperature_threshold ORDER BY c.record_time, c.log_offset) AS final_threshold
    FROM telemetry_log t JOIN changes c ON c.record_key = t.record_key AND c.record_time <= t.record_time
    WHERE t.temperature IS NOT NULL
    GROUP BY ALL
)
SELECT log_partition, log_offset, record_key, record_time, temperature, first_threshold,
       CASE WHEN temperature::BIGINT - first_threshold >= 5 THEN 'HIGH'
            WHEN temperature > first_threshold THEN 'WARNING' ELSE 'NONE' END AS first_level,
       final_threshold,
       CASE WHEN temperature::BIGINT - final_threshold >= 5 THEN 'HIGH'
            WHEN temperature > final_threshold THEN 'WARNING' ELSE 'NONE' END AS final_level
FROM thresholds
WHERE first_level <> final_level
