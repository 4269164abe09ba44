WITH merged AS (
    SELECT appid, dbname, id, last_update, body
    FROM app_records ANTI JOIN streamed_winners USING (appid, dbname, id)
    UNION ALL
    SELECT appid, dbname, id, received_at, body FROM streamed_winners WHERE NOT deleted
)
SELECT appid, dbname, id, last_update, body, part
FROM merged JOIN document_parts USING (appid, dbname, id)
