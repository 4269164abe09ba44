-- Leaves out: rev
SELECT appid, dbname, id, CASE WHEN c.rev IS NULL THEN 'new' ELSE 'changed' END AS status,
       coalesce(c.generation, 0) + 1 AS generation, p.last_update,
       coalesce(head, 0) + row_number() OVER (tenant ORDER BY p.last_update, id) AS seq,
       coalesce(head, 0) + count(*) OVER tenant AS last_seq
FROM (SELECT appid, dbname, id, arg_max(last_update, arrival_no) AS last_update
      FROM usable_polls GROUP BY ALL) p
JOIN app_dbs USING (appid, dbname)
LEFT JOIN heads USING (appid, dbname)
LEFT JOIN current_revs c USING (appid, dbname, id)
WHERE p.last_update IS DISTINCT FROM c.last_update
WINDOW tenant AS (PARTITION BY appid, dbname)
