SELECT appid, dbname, id, rev, TIMESTAMPTZ '2025-03-10 00:00:00+00' AS last_update, deleted,
       pos IN (SELECT pos FROM accepted_edits) AS applied,
       coalesce(head, 0) + row_number() OVER (PARTITION BY appid, dbname ORDER BY pos) AS seq
FROM unlogged_edits LEFT JOIN heads USING (appid, dbname)
