SELECT appid, dbname, seq, id, rev, deleted
FROM log LEFT JOIN floors USING (appid, dbname)
WHERE seq > coalesce(lowest, 0)
