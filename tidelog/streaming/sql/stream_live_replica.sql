SELECT appid, dbname, id, rev, global_seq, body
FROM current_revs JOIN app_records USING (appid, dbname, id)
WHERE NOT deleted
