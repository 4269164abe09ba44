-- Leaves out: rev
WITH reads AS (
    SELECT r.*, checkpoint_ts AS mark
    FROM (FROM feed_reads SEMI JOIN app_dbs USING (appid, dbname)) r
    ASOF LEFT JOIN (FROM feed_checkpoints WHERE checkpoint_ts IS NOT NULL) c
      ON r.appid = c.appid AND r.dbname = c.dbname AND since >= seq
),
grown AS (
    SELECT appid, dbname, seq, id, generation, false AS minted FROM log
    UNION ALL
    SELECT appid, dbname,
           coalesce(head, 0)
               + row_number() OVER (PARTITION BY appid, dbname ORDER BY last_update, id),
           id, next_generation, true
    FROM uncaptured_records u LEFT JOIN heads USING (appid, dbname)
    WHERE last_update IS NOT NULL AND EXISTS (
        FROM reads r
        WHERE r.appid = u.appid AND r.dbname = u.dbname AND (mark IS NULL OR last_update > mark))
),
new_heads AS (SELECT appid, dbname, max(seq) AS last_seq FROM grown GROUP BY ALL)
SELECT request_id, coalesce(seq, 0) AS seq, r.appid, r.dbname, mark, id, generation, minted,
       coalesce(last_seq, 0) AS last_seq
FROM reads r LEFT JOIN new_heads USING (appid, dbname)
LEFT JOIN grown g
  ON r.appid = g.appid AND r.dbname = g.dbname AND seq > since AND seq <= since + page_limit
