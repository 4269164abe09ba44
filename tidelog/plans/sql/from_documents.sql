-- Leaves out: record
SELECT request_id, doc_index, appid, dbname, doc ->> '$._id' AS id, doc ->> '$._rev' AS rev,
       CASE WHEN (doc -> '$._deleted')::VARCHAR = 'true' THEN 'delete'
            WHEN rev LIKE '1-%' THEN 'create' ELSE 'update' END AS op
FROM request_documents
WHERE NOT new_edits AND json_type(doc, '$._id') = 'VARCHAR' AND json_type(doc, '$._rev') = 'VARCHAR'
  AND regexp_full_match(split_part(rev, '-', 1), '[0-9]{1,18}')
