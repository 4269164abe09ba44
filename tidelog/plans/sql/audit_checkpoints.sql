WITH checked AS (
    SELECT c.*, coalesce(h.head, 0) AS head, unnest([
        CASE WHEN NOT EXISTS (FROM app_dbs d WHERE d.appid = c.appid AND d.dbname = c.dbname)
             THEN 'unregistered' END,
        CASE WHEN c.checkpoint_ts IS NULL THEN 'no_time' END,
        CASE WHEN c.seq < 0 OR c.seq > coalesce(h.head, 0) THEN 'out_of_range' END,
        CASE WHEN EXISTS (FROM feed_checkpoints e
                          WHERE e.appid = c.appid AND e.dbname = c.dbname
                            AND e.seq < c.seq AND e.checkpoint_ts > c.checkpoint_ts)
             THEN 'time_back' END]) AS finding
    FROM feed_checkpoints c LEFT JOIN heads h USING (appid, dbname)
)
SELECT appid, dbname, seq, finding, checkpoint_ts, head FROM checked WHERE finding IS NOT NULL
