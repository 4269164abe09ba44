SELECT appid, dbname, id, l.rev, l.doc, count(*) - 1 AS dropped,
       count(*) FILTER (v.generation = l.generation) > 1 AS forked
FROM latest_local l JOIN local_versions v USING (appid, dbname, id)
GROUP BY ALL
