SELECT DISTINCT request_id, id, rev, appid, dbname, served IS NOT NULL AS ok,
       CASE WHEN NOT ok THEN 'not_found' END AS error,
       CASE WHEN NOT ok THEN 'deleted' END AS reason, body
FROM requested_pairs JOIN app_dbs USING (appid, dbname)
LEFT JOIN servable_revs USING (appid, dbname, id, rev)
