SELECT appid, dbname, bundle_no, endpoint,
       coalesce(list(id ORDER BY pos) FILTER (op = 'create'), []) AS create_ids,
       coalesce(list(id ORDER BY pos) FILTER (op = 'update'), []) AS update_ids,
       coalesce(list(id ORDER BY pos) FILTER (op = 'delete'), []) AS delete_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY appid, dbname ORDER BY pos) - 1) // 25 AS bundle_no
      FROM accepted_edits)
JOIN app_dbs USING (appid, dbname)
GROUP BY ALL
