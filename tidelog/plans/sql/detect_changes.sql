SELECT appid, dbname, id, r.last_update, c.rev AS current_rev, c.last_update AS logged_update,
       CASE WHEN c.rev IS NULL THEN 'new'
            WHEN r.last_update IS DISTINCT FROM c.last_update THEN 'changed'
            ELSE 'unchanged' END AS status,
       CASE WHEN c.rev IS NULL THEN 'new'
            WHEN r.last_update > coalesce(c.last_update, '-infinity') THEN 'changed'
            ELSE 'unchanged' END AS status_if_newer
FROM app_records r LEFT JOIN current_revs c USING (appid, dbname, id)
