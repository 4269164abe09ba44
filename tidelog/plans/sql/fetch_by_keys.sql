SELECT appid, dbname, id, last_update, body, count(DISTINCT request_id) AS requests
FROM app_records
JOIN (FROM listed_ids UNION ALL BY NAME FROM requested_pairs) USING (appid, dbname, id)
GROUP BY ALL
