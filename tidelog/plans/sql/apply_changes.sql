SELECT *, 'kept' AS op FROM app_records ANTI JOIN accepted_edits USING (appid, dbname, id)
UNION ALL
SELECT appid, dbname, id, TIMESTAMPTZ '2025-03-10 00:00:00+00', body, op
FROM accepted_edits WHERE NOT deleted
