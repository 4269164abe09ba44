-- Leaves out: replica_digest, gateway_digest
SELECT appid, dbname, replica, split_part(id, '/', 1) AS collection,
       count(w.rev) AS replica_docs, count(g.rev) AS gateway_docs,
       bool_and(w.rev IS NOT DISTINCT FROM g.rev) AS in_sync
FROM replica_winners w
FULL JOIN (FROM replicas JOIN current_revs USING (appid, dbname)) g
USING (appid, dbname, replica, id)
GROUP BY ALL
