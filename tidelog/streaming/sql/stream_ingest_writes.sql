SELECT appid, dbname, id, pos, rev, deleted, body FROM streamed_winners
