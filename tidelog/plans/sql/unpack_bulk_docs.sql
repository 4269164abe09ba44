-- Leaves out: body
SELECT request_id, doc_index, appid, dbname, new_edits,
       CASE WHEN json_type(doc, '$._id') = 'VARCHAR' THEN doc ->> '$._id' END AS id,
       CASE WHEN json_type(doc, '$._rev') = 'VARCHAR' THEN doc ->> '$._rev' END AS rev,
       (doc -> '$._deleted')::VARCHAR IS NOT DISTINCT FROM 'true' AS deleted,
       len(list_filter(list_distinct(json_keys(doc)),
                       lambda name: name NOT IN ('_id', '_rev', '_deleted')))::INT AS members
FROM request_documents
