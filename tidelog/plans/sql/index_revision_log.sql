SELECT appid, dbname, id, count(*) AS revisions, min(seq) AS first_seq, max(seq) AS last_seq,
       max(generation) AS stored_generation, arg_max(rev, seq) FILTER (applied) AS current_rev
FROM log
GROUP BY ALL
