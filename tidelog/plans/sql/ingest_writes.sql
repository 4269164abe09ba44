SELECT pos, appid, dbname, id, rev,
       CASE WHEN d.appid IS NULL THEN 'unknown_tenant'
            WHEN id IS NULL OR NOT well_formed THEN 'invalid'
            WHEN pos NOT IN (SELECT pos FROM unlogged_edits) THEN 'replay'
            WHEN pos NOT IN (SELECT pos FROM winning_edits) THEN 'superseded'
            WHEN pos NOT IN (SELECT pos FROM accepted_edits) THEN 'stale'
            ELSE op END AS outcome,
       d.appid IS NOT NULL AND id IS NOT NULL AND well_formed AS ok,
       coalesce(head, 0) + place AS seq
FROM pushes p LEFT JOIN app_dbs d USING (appid, dbname) LEFT JOIN heads USING (appid, dbname)
LEFT JOIN (SELECT pos, row_number() OVER (PARTITION BY appid, dbname ORDER BY pos) AS place
           FROM unlogged_edits) USING (pos)
WHERE NOT p.new_edits
