WITH RECURSIVE walks AS (
    SELECT appid, dbname, replica, id, rev, parent_rev, generation, 1::BIGINT AS depth
    FROM replica_winners ANTI JOIN revstore USING (appid, dbname, id, rev)
    UNION ALL
    SELECT w.appid, w.dbname, w.replica, w.id, w.rev, h.parent_rev, h.generation, depth + 1
    FROM walks w JOIN held_revs h USING (appid, dbname, replica, id)
    ANTI JOIN revstore s ON (s.appid, s.dbname, s.id, s.rev) = (h.appid, h.dbname, h.id, h.rev)
    WHERE h.rev = w.parent_rev AND h.generation < w.generation
)
SELECT appid, dbname, replica, id, w.rev, base_rev, depth,
       CASE WHEN base_rev = c.rev THEN 'fast_forward' WHEN base_rev IS NOT NULL THEN 'fork'
            WHEN parent_rev IS NULL THEN 'new' ELSE 'broken' END AS state
FROM walks w LEFT JOIN current_revs c USING (appid, dbname, id)
LEFT JOIN (SELECT appid, dbname, id, rev AS parent_rev, rev AS base_rev FROM logged_revs)
USING (appid, dbname, id, parent_rev)
QUALIFY depth = max(depth) OVER (PARTITION BY appid, dbname, replica, id)
