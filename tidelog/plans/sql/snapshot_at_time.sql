SELECT appid, dbname, id, rev, seq, last_update, snapshot_seq
FROM log JOIN (
    SELECT appid, dbname, max(seq) AS snapshot_seq FROM feed_checkpoints
    WHERE checkpoint_ts <= TIMESTAMPTZ '2025-02-10 00:00:00+00' GROUP BY ALL
) USING (appid, dbname)
WHERE applied AND seq <= snapshot_seq
QUALIFY seq = max(seq) OVER (PARTITION BY appid, dbname, id) AND NOT deleted
