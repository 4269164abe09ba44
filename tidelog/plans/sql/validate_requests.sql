SELECT request_id, appid, dbname, route, copies,
       CASE WHEN route NOT IN ('info', '_local', '_changes', '_revs_diff', '_all_docs', '_bulk_get',
                               '_bulk_docs') THEN 'unknown_route'
            WHEN d.appid IS NULL THEN 'unknown_tenant'
            WHEN NOT well_formed THEN 'malformed' ELSE 'ok' END AS verdict
FROM requests LEFT JOIN app_dbs d USING (appid, dbname)
