WITH found AS (
    SELECT request_id, list({'id': id, 'rev': rev, 'body': body} ORDER BY id) AS items
    FROM (SELECT DISTINCT request_id, appid, dbname, id FROM listed_ids)
    JOIN servable_revs USING (appid, dbname, id)
    WHERE NOT starts_with(id, '_local/')
    GROUP BY ALL
)
SELECT request_id, appid, dbname, coalesce(len(items), 0) AS total_rows, coalesce(items, []) AS rows
FROM requests JOIN app_dbs USING (appid, dbname) LEFT JOIN found USING (request_id)
WHERE route = '_all_docs' AND well_formed
