SELECT request_id, r.appid, r.dbname,
       coalesce(list({'seq': seq, 'id': id, 'changes': [{'rev': rev}]} ORDER BY seq)
                FILTER (seq IS NOT NULL), []) AS results,
       coalesce(head, 0) AS last_seq, coalesce(max(seq), since) AS next_since
FROM feed_reads r JOIN app_dbs USING (appid, dbname) LEFT JOIN heads USING (appid, dbname)
LEFT JOIN (SELECT request_id, seq, id, rev FROM feed_reads JOIN log USING (appid, dbname)
           WHERE since < seq AND seq <= since + page_limit) USING (request_id)
GROUP BY request_id, r.appid, r.dbname, head, since
