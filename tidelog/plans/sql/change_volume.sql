SELECT *, (sum(revisions) OVER (PARTITION BY appid, dbname ORDER BY update_date))::BIGINT
              AS running_revisions
FROM (
    SELECT appid, dbname, (last_update AT TIME ZONE 'UTC')::DATE AS update_date,
           count(*) AS revisions, count(DISTINCT id) AS documents,
           count(*) FILTER (applied AND NOT deleted AND rev LIKE '1-%') AS creates,
           count(*) FILTER (applied AND NOT deleted AND rev NOT LIKE '1-%') AS updates,
           count(*) FILTER (applied AND deleted) AS deletes,
           count(*) FILTER (NOT applied) AS losers
    FROM revstore WHERE last_update IS NOT NULL GROUP BY ALL
)
