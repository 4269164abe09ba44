-- Leaves out: generation
SELECT appid, dbname, id, CASE WHEN c.rev IS NULL THEN 'new' ELSE 'changed' END AS status,
       coalesce(c.generation, 0) AS base_generation, max(p.last_update) AS last_update
FROM usable_polls p JOIN app_dbs USING (appid, dbname)
LEFT JOIN current_revs c USING (appid, dbname, id)
WHERE c.last_update IS NULL OR c.last_update < p.last_update
GROUP BY ALL
