SELECT appid, dbname, id, last_update, body, part, true AS rewritten
FROM app_records JOIN document_parts USING (appid, dbname, id)
