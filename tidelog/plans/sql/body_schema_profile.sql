WITH members AS (
    SELECT appid, dbname, split_part(id, '/', 1) AS collection, total,
           unnest(json_keys(fields)) AS member_name, unnest(json_type(fields, '$.*')) AS kind
    FROM (SELECT *, count(*) OVER (PARTITION BY split_part(id, '/', 1)) AS total
          FROM object_records)
)
SELECT collection, member_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, count(DISTINCT (appid, dbname)) AS tenants,
       count(*) / any_value(total) AS share
FROM members GROUP BY ALL
