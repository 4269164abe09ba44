-- Leaves out: rev
SELECT appid, dbname, id, rev AS previous_rev, last_update AS last_seen,
       generation + 1 AS generation,
       head + row_number() OVER (tenant ORDER BY id) AS seq, head + count(*) OVER tenant AS last_seq
FROM current_revs JOIN app_dbs USING (appid, dbname) JOIN heads USING (appid, dbname)
ANTI JOIN app_records USING (appid, dbname, id)
WHERE NOT deleted
WINDOW tenant AS (PARTITION BY appid, dbname)
