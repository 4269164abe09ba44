SELECT request_id, item_index, k.appid, k.dbname, k.id, local_id IS NOT NULL AS is_local, local_id,
       rev, doc
FROM (SELECT *, CASE WHEN starts_with(id, '_local/') THEN id[8:] END AS local_id FROM listed_ids) k
LEFT JOIN latest_local l ON l.appid = k.appid AND l.dbname = k.dbname AND l.id = local_id
