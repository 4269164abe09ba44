SELECT request_id, id, appid, dbname,
       list({'rev': rev, 'body': body,
             'error': CASE WHEN served IS NULL THEN 'not_found' END,
             'reason': CASE WHEN served IS NULL THEN 'deleted' END}
            ORDER BY served NULLS LAST, rev) AS docs
FROM (SELECT DISTINCT request_id, appid, dbname, id, rev FROM requested_pairs)
JOIN app_dbs USING (appid, dbname) LEFT JOIN servable_revs USING (appid, dbname, id, rev)
GROUP BY ALL
