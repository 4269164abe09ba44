-- Leaves out: rev
WITH newer AS (
    SELECT appid, dbname, id, arrival_no, coalesce(c.generation, 0) AS base
    FROM usable_polls p JOIN app_dbs USING (appid, dbname)
    LEFT JOIN current_revs c USING (appid, dbname, id)
    WHERE (c.last_update IS NULL OR c.last_update < p.last_update) AND NOT EXISTS (
        FROM usable_polls e
        WHERE e.appid = p.appid AND e.dbname = p.dbname AND e.id = p.id
          AND e.arrival_no < p.arrival_no AND e.last_update >= p.last_update)
),
entries AS (
    SELECT appid, dbname, 'poll' AS origin, 0 AS batch_id, arrival_no AS source_no, id,
           base + row_number() OVER (PARTITION BY appid, dbname, id ORDER BY arrival_no)
               AS generation,
           false AS deleted
    FROM newer
    UNION ALL
    SELECT appid, dbname, 'push', batch_id, pos, id, generation, deleted FROM edits
    SEMI JOIN app_dbs USING (appid, dbname) ANTI JOIN revstore USING (appid, dbname, id, rev)
    QUALIFY row_number() OVER (PARTITION BY appid, dbname, id, rev ORDER BY batch_id, pos) = 1
)
SELECT appid, dbname,
       coalesce(head, 0) + row_number() OVER (
           PARTITION BY appid, dbname ORDER BY origin, batch_id, source_no) AS seq,
       origin, source_no, id, generation, deleted
FROM entries LEFT JOIN heads USING (appid, dbname)
