WITH stores AS (
    SELECT appid, dbname, replica, id, rev, generation, deleted FROM replica_winners
    UNION ALL
    SELECT appid, dbname, NULL, id, rev, generation, deleted
    FROM current_revs SEMI JOIN replicas USING (appid, dbname)
)
SELECT appid, dbname, id, rev, bool_or(deleted) AS deleted,
       count(replica) = count(*) AS gateway_changed, members - count(replica) AS replicas_changed
FROM (FROM stores
      QUALIFY rank() OVER (PARTITION BY appid, dbname, id ORDER BY generation DESC, rev DESC) = 1)
JOIN (SELECT appid, dbname, count(*) AS members FROM replicas GROUP BY ALL) USING (appid, dbname)
GROUP BY appid, dbname, id, rev, members
