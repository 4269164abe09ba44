SELECT table_name, appid, dbname, id, rev, seq, ts, deleted, applied, content
FROM (
    SELECT 'app_dbs' AS table_name, *, endpoint AS content FROM app_dbs
    UNION ALL BY NAME
    SELECT 'revstore' AS table_name, *, global_seq AS seq, last_update AS ts FROM revstore
    UNION ALL BY NAME
    SELECT 'feed_checkpoints' AS table_name, *, checkpoint_ts AS ts FROM feed_checkpoints
    UNION ALL BY NAME SELECT 'localdocs' AS table_name, *, doc AS content FROM localdocs
)
