-- High readings at least ten minutes after the last one notified, per key and partition.
WITH RECURSIVE candidates AS (
    SELECT log_partition, log_offset, record_key, record_time, temperature,
        row_number() OVER (PARTITION BY record_key, log_partition ORDER BY log_offset) AS candidate_no
    FROM telemetry_log
    WHERE record_key IS NOT NULL AND temperature >= 30
), notified AS (
    SELECT *, 0::BIGINT AS suppressed_before FROM candidates WHERE candidate_no = 1
    UNION ALL
    SELECT c.*, c.candidate_no - n.candidate_no - 1
    FROM notified n JOIN candidates c ON c.record_key = n.record_key AND c.log_partition = n.log_partition
    WHERE c.candidate_no > n.candidate_no AND c.record_time >= n.record_time + INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (PARTITION BY c.record_key, c.log_partition ORDER BY c.candidate_no) = 1
)
SELECT * EXCLUDE (candidate_no) FROM notified
