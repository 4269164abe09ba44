SELECT DISTINCT request_id, appid, dbname, id, rev
FROM requested_pairs SEMI JOIN current_revs USING (appid, dbname, id, rev)
