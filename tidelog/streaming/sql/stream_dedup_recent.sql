-- For polls that arrive in the order in which they were made, so that none is behind the watermark.
SELECT appid, dbname, id, last_update, arrival_no, polled_at,
       CASE WHEN last_update <= polled_at - INTERVAL 24 HOUR THEN 'too_old'
            WHEN last_update > polled_at + INTERVAL 24 HOUR THEN 'too_new'
            ELSE 'first' END AS outcome
FROM usable_polls
QUALIFY outcome != 'first'
     OR row_number() OVER (PARTITION BY appid, dbname, id, last_update, outcome ORDER BY arrival_no) = 1
