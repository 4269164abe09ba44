SELECT global_seq, appid, dbname, seq FROM log
