-- Leaves out: rev
SELECT appid, dbname, id, CASE WHEN current_rev IS NULL THEN 'new' ELSE 'changed' END AS status,
       current_rev AS previous_rev, next_generation AS generation, last_update,
       coalesce(head, 0) + row_number() OVER (tenant ORDER BY last_update, id) AS seq,
       coalesce(head, 0) + count(*) OVER tenant AS last_seq
FROM uncaptured_records JOIN app_dbs USING (appid, dbname)
LEFT JOIN heads USING (appid, dbname) LEFT JOIN marks USING (appid, dbname)
WHERE last_update IS NOT NULL AND (mark IS NULL OR last_update > mark)
WINDOW tenant AS (PARTITION BY appid, dbname)
