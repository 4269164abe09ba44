SELECT request_id, id, appid, dbname, len(revs) AS offered,
       list_filter(revs, lambda rev: NOT list_contains(coalesce(known, []), rev)) AS missing
FROM offered_lists JOIN app_dbs USING (appid, dbname)
LEFT JOIN (SELECT appid, dbname, id, list(rev) AS known FROM revstore GROUP BY ALL)
USING (appid, dbname, id)
