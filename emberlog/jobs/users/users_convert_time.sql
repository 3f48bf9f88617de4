-- Every record, with its time as a timestamp if that is in the years 1000 to 9999.
SELECT log_partition, log_offset, record_key,
    CASE WHEN registertime BETWEEN -30610224000000 AND 253402300799999
        THEN make_timestamptz(registertime * 1000)
    END AS registertime,
    userid, regionid, gender
FROM user_log
