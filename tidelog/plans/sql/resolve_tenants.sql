SELECT DISTINCT request_id, appid, dbname, d.appid IS NOT NULL AS found, endpoint
FROM sync_requests LEFT JOIN app_dbs d USING (appid, dbname)
