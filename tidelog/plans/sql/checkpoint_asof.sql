SELECT request_id, r.appid, r.dbname, since, seq AS checkpoint_seq, checkpoint_ts AS mark
FROM feed_reads r ASOF LEFT JOIN (FROM feed_checkpoints WHERE checkpoint_ts IS NOT NULL) c
  ON r.appid = c.appid AND r.dbname = c.dbname AND since >= seq
