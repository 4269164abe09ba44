-- `timely` holds for polls that arrive in the order in which they were made; the rows always do.
SELECT appid, dbname, id, last_update, arrival_no, polled_at,
       last_update > polled_at - INTERVAL 24 HOUR
           AND last_update <= polled_at + INTERVAL 24 HOUR AS timely
FROM usable_polls
QUALIFY row_number() OVER (PARTITION BY appid, dbname, id, last_update ORDER BY arrival_no) = 1
