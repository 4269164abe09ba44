WITH gaps AS (
    SELECT request_id, appid, dbname, replica,
           1 + max(least(since + page_limit, coalesce(head, 0))) OVER (
               PARTITION BY appid, dbname, replica ORDER BY received_at, request_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS from_seq,
           least(since, coalesce(head, 0)) AS to_seq
    FROM feed_reads LEFT JOIN heads USING (appid, dbname)
    WHERE replica IS NOT NULL
)
SELECT *, (SELECT count(*) FROM current_revs c
           WHERE c.appid = g.appid AND c.dbname = g.dbname AND seq BETWEEN from_seq AND to_seq)
              AS current_skipped
FROM gaps g WHERE from_seq <= to_seq
