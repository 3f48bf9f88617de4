-- The ten newest complete registrations.
SELECT row_number() OVER (ORDER BY registertime DESC, userid, regionid, gender)::INTEGER AS place,
    registertime, userid, regionid, gender,
    CASE WHEN registertime BETWEEN -30610224000000 AND 253402300799999
        THEN strftime(make_timestamp(registertime * 1000), '%Y-%m-%d %H:%M:%S.%g0')
    END AS registered_text
FROM user_log
WHERE registertime IS NOT NULL AND userid IS NOT NULL AND regionid IS NOT NULL AND gender IS NOT NULL
QUALIFY place <= 10
