SELECT appid, dbname, coalesce(head, 0) AS update_seq,
       count(*) FILTER (NOT deleted) AS doc_count, count(*) FILTER (deleted) AS doc_del_count
FROM app_dbs LEFT JOIN heads USING (appid, dbname) LEFT JOIN current_revs USING (appid, dbname)
GROUP BY ALL
