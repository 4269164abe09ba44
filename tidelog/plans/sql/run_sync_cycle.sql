WITH minted AS (SELECT * FROM uncaptured_records WHERE last_update IS NOT NULL),
passed AS (
    SELECT appid, dbname, id, deleted
    FROM accepted_edits LEFT JOIN minted USING (appid, dbname, id)
    WHERE generation >= coalesce(next_generation, 0)
),
facts AS (
    SELECT appid, dbname, 'logged' AS fact FROM revstore
    UNION ALL SELECT appid, dbname, 'captured' FROM minted
    UNION ALL SELECT appid, dbname, 'pushed' FROM unlogged_edits
    UNION ALL SELECT appid, dbname, 'stale'
              FROM winning_edits ANTI JOIN passed USING (appid, dbname, id)
    UNION ALL SELECT appid, dbname, if(deleted, 'removed', 'saved') FROM passed
    UNION ALL SELECT appid, dbname, 'kept'
              FROM app_records ANTI JOIN passed USING (appid, dbname, id)
)
SELECT appid, dbname,
       count(*) FILTER (fact = 'captured') AS captured, count(*) FILTER (fact = 'pushed') AS pushed,
       count(*) FILTER (fact = 'stale') AS stale, count(*) FILTER (fact = 'saved') AS saved,
       count(*) FILTER (fact = 'removed') AS removed,
       count(*) FILTER (fact IN ('kept', 'saved')) AS records,
       count(*) FILTER (fact IN ('logged', 'captured', 'pushed')) AS last_seq
FROM app_dbs LEFT JOIN facts USING (appid, dbname)
GROUP BY ALL
