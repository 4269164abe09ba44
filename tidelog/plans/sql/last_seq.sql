SELECT appid, dbname, coalesce(head, 0) AS last_seq
FROM app_dbs LEFT JOIN heads USING (appid, dbname)
