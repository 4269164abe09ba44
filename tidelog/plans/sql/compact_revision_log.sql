SELECT appid, dbname, seq, id, rev, last_update, deleted, applied,
       CASE WHEN global_seq IN (SELECT global_seq FROM current_revs) THEN 'current'
            WHEN rank() OVER (PARTITION BY appid, dbname, id ORDER BY generation DESC, rev DESC) = 1
            THEN 'greatest'
            WHEN seq > coalesce(lowest, head) THEN 'unread' END AS kept_as
FROM log JOIN heads USING (appid, dbname) LEFT JOIN floors USING (appid, dbname)
QUALIFY kept_as IS NOT NULL
