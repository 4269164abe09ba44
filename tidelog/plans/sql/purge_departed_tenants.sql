SELECT appid, dbname, registered IS NULL AS purged, count(global_seq) AS log_rows,
       count(seq) AS checkpoints, count(doc) AS local_versions
FROM (SELECT appid, dbname, global_seq FROM revstore
      UNION ALL BY NAME SELECT appid, dbname, seq FROM feed_checkpoints
      UNION ALL BY NAME SELECT appid, dbname, doc FROM localdocs)
LEFT JOIN (SELECT appid, dbname, true AS registered FROM app_dbs) USING (appid, dbname)
GROUP BY ALL
