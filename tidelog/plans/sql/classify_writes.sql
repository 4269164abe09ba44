SELECT pos, appid, dbname, id, rev, op FROM edits
