SELECT appid, dbname, id, last_update, current_rev, mark,
       CASE WHEN last_update IS NULL THEN 'no_time' WHEN current_rev IS NULL THEN 'never_logged'
            WHEN last_update < logged_update THEN 'went_back' ELSE 'late' END AS cause
FROM uncaptured_records LEFT JOIN marks USING (appid, dbname)
WHERE last_update IS NULL OR last_update <= mark
