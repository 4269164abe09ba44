-- Leaves out: local_revs
WITH served AS (
    SELECT request_id, appid, dbname, received_at, results AS verdicts,
           (body ->> '$.new_edits') IS NOT DISTINCT FROM 'false'
               AND coalesce(status, 400) >= 400 AS failed
    FROM requests SEMI JOIN app_dbs USING (appid, dbname)
    LEFT JOIN bulk_docs_replies USING (request_id)
    WHERE route = '_bulk_docs' AND well_formed
),
sent AS (
    SELECT *, CASE WHEN json_type(doc, '$._id') = 'VARCHAR' THEN doc ->> '$._id' END AS id,
           CASE WHEN json_type(doc, '$._rev') = 'VARCHAR' THEN doc ->> '$._rev' END AS rev,
           coalesce(regexp_full_match(split_part(rev, '-', 1), '[0-9]{1,18}'), false) AS well_formed
    FROM request_documents JOIN served USING (request_id, appid, dbname) WHERE NOT failed
),
judged AS (
    SELECT *, CASE
        WHEN new_edits AND NOT coalesce(starts_with(id, '_local/'), false) THEN 'unauthorized'
        WHEN new_edits THEN CASE WHEN rev <> '' AND NOT well_formed THEN 'invalid' END
        WHEN id IS NULL OR NOT well_formed THEN 'invalid'
        WHEN len(list_filter(verdicts, lambda v: v.id = sent.id AND NOT v.ok)) > 0 THEN 'refused'
    END AS error
    FROM sent
),
lists AS (
    SELECT request_id,
           list({'ok': error IS NULL, 'id': id, 'rev': rev, 'error': error} ORDER BY doc_index)
               AS results
    FROM judged GROUP BY request_id
),
logged AS (
    SELECT request_id FROM judged ANTI JOIN revstore USING (appid, dbname, id, rev)
    WHERE NOT new_edits AND error IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY appid, dbname, id, rev ORDER BY received_at, request_id) = 1
)
SELECT request_id, appid, dbname, CASE WHEN failed THEN 503 ELSE 200 END AS status,
       CASE WHEN NOT failed THEN coalesce(results, []) END AS results,
       (coalesce(head, 0) + sum(coalesce(added, 0)) OVER (
           PARTITION BY appid, dbname ORDER BY received_at, request_id))::BIGINT AS last_seq
FROM served LEFT JOIN lists USING (request_id) LEFT JOIN heads USING (appid, dbname)
LEFT JOIN (SELECT request_id, count(*) AS added FROM logged GROUP BY ALL) USING (request_id)
