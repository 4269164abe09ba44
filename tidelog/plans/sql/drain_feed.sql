SELECT appid, dbname, page_no, page_no * 100 AS since, max(seq) AS next_since, count(*) AS entries,
       count(DISTINCT id) AS documents,
       count(*) FILTER (global_seq IN (SELECT global_seq FROM current_revs)) AS current_entries
FROM (SELECT *, (seq - 1) // 100 AS page_no FROM log) JOIN app_dbs USING (appid, dbname)
GROUP BY appid, dbname, page_no
