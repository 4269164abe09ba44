SELECT *, false AS added FROM feed_checkpoints
UNION ALL
SELECT *, TIMESTAMPTZ '2025-03-10 00:00:00+00', true
FROM (SELECT appid, dbname, coalesce(head, 0) AS seq
      FROM app_dbs LEFT JOIN heads USING (appid, dbname))
ANTI JOIN feed_checkpoints USING (appid, dbname, seq)
