-- Leaves out: rev
WITH puts AS (
    SELECT pos, appid, dbname, id[8:] AS local_id, generation + 1 AS next_generation,
           coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false)
               AND (well_formed OR coalesce(rev, '') = '') AS ok
    FROM pushes p JOIN app_dbs USING (appid, dbname)
    WHERE coalesce(p.new_edits, true) AND starts_with(id, '_local/')
)
SELECT pos, appid, dbname, local_id, ok, CASE WHEN ok THEN next_generation END AS generation,
       coalesce(held, 0) + count(*) FILTER (ok) OVER (PARTITION BY appid, dbname, local_id)
           AS versions
FROM puts
LEFT JOIN (SELECT appid, dbname, id AS local_id, count(*) AS held FROM localdocs GROUP BY ALL)
USING (appid, dbname, local_id)
