SELECT appid, dbname, replica, id, c.seq, c.rev, c.deleted,
       CASE WHEN NOT c.deleted THEN r.body END AS body,
       w.rev IS NULL OR (c.generation, c.rev) > (w.generation, w.rev) AS wins, head AS new_cursor
FROM replicas JOIN app_dbs USING (appid, dbname) JOIN heads USING (appid, dbname)
JOIN current_revs c USING (appid, dbname)
ANTI JOIN replica_revs USING (appid, dbname, replica, id, rev)
LEFT JOIN (FROM cursors WHERE direction = 'pull') USING (appid, dbname, replica)
LEFT JOIN app_records r USING (appid, dbname, id)
LEFT JOIN replica_winners w USING (appid, dbname, replica, id)
WHERE c.seq > coalesce(saved, 0) AND (c.deleted OR r.id IS NOT NULL)
