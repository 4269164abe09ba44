WITH openings AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER (
                  PARTITION BY appid, dbname, replica ORDER BY received_at) + INTERVAL 30 MINUTE,
              true) AS opens
    FROM (SELECT DISTINCT * FROM sync_requests) WHERE replica IS NOT NULL
)
SELECT appid, dbname, replica, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS requests, count(*) FILTER (route = '_changes') AS feed_reads,
       count(*) FILTER (route IN ('_bulk_get', '_all_docs')) AS fetches,
       count(*) FILTER (route IN ('_revs_diff', '_bulk_docs')) AS push_steps
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY appid, dbname, replica ORDER BY received_at)
                    AS session_no
      FROM openings)
GROUP BY appid, dbname, replica, session_no
