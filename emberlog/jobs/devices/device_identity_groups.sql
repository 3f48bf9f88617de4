-- Groups of keys that are linked by shared serial numbers.
WITH RECURSIVE carried AS (
    SELECT DISTINCT record_key, nullif(serial, '') AS serial FROM device_log WHERE record_key IS NOT NULL
), reached AS (
    SELECT record_key, record_key AS member FROM carried
    UNION
    SELECT r.record_key, theirs.record_key
    FROM reached r
    JOIN carried ours ON ours.record_key = r.member
    JOIN carried theirs ON theirs.serial = ours.serial
)
SELECT r.record_key, min(member) AS group_key, count(DISTINCT member) AS group_size,
    count(DISTINCT serial) AS group_serials
FROM reached r JOIN carried c ON c.record_key = r.member
GROUP BY r.record_key
