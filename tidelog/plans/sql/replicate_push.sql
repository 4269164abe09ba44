SELECT appid, dbname, replica, id, rev,
       CASE WHEN deleted THEN 'delete' WHEN rev LIKE '1-%' THEN 'create' ELSE 'update' END AS op,
       body,
       generation >= coalesce(stored_generation, 0) AND row_number() OVER (
           PARTITION BY appid, dbname, id ORDER BY generation DESC, rev DESC, replica
       ) = 1 AS applied,
       local_head AS new_cursor
FROM replica_winners JOIN app_dbs USING (appid, dbname) JOIN replicas USING (appid, dbname, replica)
ANTI JOIN revstore USING (appid, dbname, id, rev)
LEFT JOIN (FROM cursors WHERE direction = 'push') USING (appid, dbname, replica)
LEFT JOIN stored_generations USING (appid, dbname, id)
WHERE local_seq > coalesce(saved, 0) AND well_formed AND (deleted OR body IS NOT NULL)
