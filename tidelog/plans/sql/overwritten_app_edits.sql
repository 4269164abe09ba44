SELECT appid, dbname, id, pos, rev, replica, deleted AS deletes, last_update AS app_update,
       r.body AS lost_body, last_update > received_at AS app_is_later
FROM accepted_edits JOIN uncaptured_records r USING (appid, dbname, id)
WHERE last_update IS NOT NULL
