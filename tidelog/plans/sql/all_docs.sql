SELECT request_id, id, appid, dbname, c.rev, r.last_update, r.body,
       count(*) OVER (PARTITION BY request_id) AS total_rows
FROM (SELECT DISTINCT request_id, appid, dbname, id FROM listed_ids)
JOIN app_dbs USING (appid, dbname)
JOIN app_records r USING (appid, dbname, id)
JOIN current_revs c USING (appid, dbname, id)
WHERE NOT starts_with(id, '_local/')
