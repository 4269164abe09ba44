SELECT request_id, seq, appid, dbname, id, rev, deleted
FROM feed_reads JOIN app_dbs USING (appid, dbname) JOIN log USING (appid, dbname)
WHERE since < seq AND seq <= since + page_limit
