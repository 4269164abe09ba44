-- Leaves out: doc
SELECT appid, dbname, id, rev,
       (3 + len(list_filter(list_distinct(json_keys(fields)),
                            lambda name: name NOT IN ('id', '_id', '_rev', 'last_update'))))::INT
           AS members
FROM object_records JOIN current_revs USING (appid, dbname, id)
WHERE NOT deleted
