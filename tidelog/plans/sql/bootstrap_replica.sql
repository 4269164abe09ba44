WITH minted AS (SELECT * FROM uncaptured_records WHERE last_update IS NOT NULL)
SELECT * FROM (
    SELECT appid, dbname, id, next_generation AS generation, current_rev AS logged_rev,
           true AS minted, false AS deleted, body
    FROM minted
    UNION ALL
    SELECT appid, dbname, id, generation, rev, false, deleted, CASE WHEN NOT deleted THEN body END
    FROM current_revs ANTI JOIN minted USING (appid, dbname, id)
    LEFT JOIN app_records r USING (appid, dbname, id)
    WHERE deleted OR r.id IS NOT NULL
) SEMI JOIN app_dbs USING (appid, dbname)
