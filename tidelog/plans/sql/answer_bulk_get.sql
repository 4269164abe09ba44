-- Leaves out: reply
SELECT request_id, appid, dbname, count(served) AS served, count(id) - count(served) AS not_found
FROM requests SEMI JOIN app_dbs USING (appid, dbname)
LEFT JOIN (SELECT DISTINCT request_id, id, rev FROM requested_pairs) USING (request_id)
LEFT JOIN servable_revs USING (appid, dbname, id, rev)
WHERE route = '_bulk_get' AND well_formed
GROUP BY request_id, appid, dbname
