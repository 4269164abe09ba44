SELECT appid, dbname, head AS update_seq,
       count(*) FILTER (NOT deleted) AS doc_count, count(*) FILTER (deleted) AS doc_del_count
FROM heads LEFT JOIN current_revs USING (appid, dbname)
GROUP BY ALL
