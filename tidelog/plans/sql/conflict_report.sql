WITH pool AS (
    SELECT appid, dbname, id, rev, generation, NULL AS replica FROM log WHERE NOT malformed
    UNION ALL SELECT appid, dbname, id, rev, generation, replica FROM edits
)
SELECT appid, dbname, id, generation, count(DISTINCT rev) AS revs,
       count(DISTINCT rev) FILTER (is_logged IS NULL) AS unlogged, max(rev) AS top_rev,
       count(DISTINCT replica) AS replicas,
       generation = max(generation) OVER (PARTITION BY appid, dbname, id) AS is_open
FROM pool LEFT JOIN logged_revs USING (appid, dbname, id, rev)
GROUP BY appid, dbname, id, generation
QUALIFY revs > 1
