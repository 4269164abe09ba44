SELECT request_id, appid, dbname, '_local/' || id AS id, rev IS NOT NULL AS found, rev, doc
FROM (SELECT *, payload AS id FROM requests WHERE route = '_local' AND well_formed)
JOIN app_dbs USING (appid, dbname) LEFT JOIN latest_local USING (appid, dbname, id)
