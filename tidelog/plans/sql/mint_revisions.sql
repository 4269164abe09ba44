-- Leaves out: rev
WITH changes AS (
    SELECT p.*, coalesce(c.generation, 0) AS base
    FROM (SELECT appid, dbname, id, polled_at, arg_max(last_update, arrival_no) AS last_update
          FROM usable_polls GROUP BY ALL) p
    LEFT JOIN current_revs c USING (appid, dbname, id)
    QUALIFY p.last_update IS DISTINCT FROM lag(p.last_update, 1, c.last_update)
        OVER (PARTITION BY appid, dbname, id ORDER BY polled_at)
)
SELECT appid, dbname, id,
       base + row_number() OVER (PARTITION BY appid, dbname, id ORDER BY polled_at) AS generation,
       polled_at, last_update
FROM changes
