SELECT appid, dbname, seq AS from_seq, id, row_number() OVER document AS version_no, rev, deleted,
       lead(seq) OVER document AS to_seq, lead(rev) OVER document AS next_rev,
       last_update AS valid_from, lead(last_update) OVER document AS valid_to
FROM log WHERE applied
WINDOW document AS (PARTITION BY appid, dbname, id ORDER BY seq)
