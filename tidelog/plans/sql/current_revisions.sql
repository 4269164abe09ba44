SELECT appid, dbname, id, rev, generation, seq, deleted, last_update, revisions
FROM current_revs
JOIN (SELECT appid, dbname, id, count(*) AS revisions FROM revstore GROUP BY ALL)
USING (appid, dbname, id)
