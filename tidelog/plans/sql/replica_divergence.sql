SELECT d.*,
       CASE WHEN replica_rev IS NULL THEN 'only_gateway'
            WHEN gateway_rev IS NULL THEN 'only_replica'
            WHEN (appid, dbname, id, replica_rev) IN (SELECT (appid, dbname, id, rev) FROM revstore)
            THEN 'behind'
            WHEN (appid, dbname, replica, id, gateway_rev)
                 IN (SELECT (appid, dbname, replica, id, rev) FROM replica_revs) THEN 'ahead'
            ELSE 'forked' END AS state
FROM (
    SELECT appid, dbname, replica, id, w.rev AS replica_rev, g.rev AS gateway_rev
    FROM replica_winners w FULL JOIN (FROM replicas JOIN current_revs USING (appid, dbname)) g
    USING (appid, dbname, replica, id)
    WHERE w.rev IS DISTINCT FROM g.rev
) d
