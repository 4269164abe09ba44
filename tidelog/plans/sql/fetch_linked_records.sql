WITH RECURSIVE
links AS (
    SELECT appid, dbname, id, link ->> '$' AS target
    FROM (SELECT *, unnest(json_extract(fields, ['$.parent', '$.team', '$.home', '$.away'])) AS link
          FROM object_records)
    WHERE json_type(link) = 'VARCHAR'
),
reached(appid, dbname, id, hops) USING KEY (appid, dbname, id) AS (
    SELECT DISTINCT appid, dbname, id, 0::BIGINT FROM listed_ids
    UNION ALL
    SELECT DISTINCT l.appid, l.dbname, l.target, r.hops + 1
    FROM reached r JOIN links l USING (appid, dbname, id)
    ANTI JOIN recurring.reached k ON k.appid = l.appid AND k.dbname = l.dbname AND k.id = l.target
)
SELECT appid, dbname, id, hops, last_update, body
FROM reached JOIN app_records USING (appid, dbname, id)
