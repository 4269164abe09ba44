SELECT global_seq, appid, dbname, seq, id, rev, generation, malformed, last_update, deleted, applied
FROM log
