SELECT appid, dbname, id, last_update, body, mark,
       coalesce(last_update <= mark, false) AS in_lookback
FROM app_records LEFT JOIN marks USING (appid, dbname)
WHERE last_update > coalesce(mark - INTERVAL 1 HOUR, '-infinity')
