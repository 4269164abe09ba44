SELECT appid, dbname, id, last_update, arrival_no, polled_at
FROM usable_polls
QUALIFY row_number() OVER (PARTITION BY appid, dbname, id, last_update ORDER BY arrival_no) = 1
