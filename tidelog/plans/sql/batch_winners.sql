SELECT batch_id, appid, dbname, id, pos, rev, generation, deleted, body,
       count(DISTINCT rev) OVER document AS candidates
FROM edits
WINDOW document AS (PARTITION BY batch_id, appid, dbname, id)
QUALIFY row_number() OVER (document ORDER BY generation DESC, rev DESC, pos) = 1
