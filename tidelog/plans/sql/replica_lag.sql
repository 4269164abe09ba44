SELECT appid, dbname, replica, saved AS pull_cursor, count(seq) AS head,
       count(*) FILTER (seq > saved) AS pending_entries,
       count(DISTINCT id) FILTER (seq > saved) AS pending_documents,
       min(last_update) FILTER (seq > saved) AS oldest_pending, saved > count(seq) AS beyond_head
FROM cursors LEFT JOIN log USING (appid, dbname)
WHERE direction = 'pull'
GROUP BY appid, dbname, replica, saved
