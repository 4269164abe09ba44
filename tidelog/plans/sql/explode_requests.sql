SELECT request_id, id, item_index, appid, dbname, route, rev
FROM (FROM listed_ids UNION ALL BY NAME FROM requested_pairs UNION ALL BY NAME FROM offered_revs)
