WITH earlier AS (SELECT appid, dbname, id, last_update, body FROM app_records),
merged AS (
    FROM earlier ANTI JOIN accepted_edits USING (appid, dbname, id)
    UNION ALL
    SELECT appid, dbname, id, TIMESTAMPTZ '2025-03-10 00:00:00+00', body
    FROM accepted_edits WHERE NOT deleted
),
differing AS ((FROM merged EXCEPT FROM earlier) UNION (FROM earlier EXCEPT FROM merged)),
touched AS (SELECT part FROM differing JOIN document_parts USING (appid, dbname, id))
SELECT appid, dbname, id, last_update, body, part, part IN (FROM touched) AS rewritten
FROM merged JOIN document_parts USING (appid, dbname, id)
