WITH steps AS (
    SELECT *, lag({'generation': generation, 'malformed': malformed, 'deleted': deleted,
                   'last_update': last_update})
              OVER (PARTITION BY appid, dbname, id ORDER BY seq) AS prior
    FROM log WHERE applied
)
SELECT global_seq, finding, appid, dbname, id, rev
FROM revstore JOIN (
    SELECT global_seq, 'unregistered' AS finding FROM log ANTI JOIN app_dbs USING (appid, dbname)
    UNION ALL SELECT global_seq, 'malformed_rev' FROM log WHERE malformed
    UNION ALL SELECT global_seq, 'no_time' FROM log WHERE last_update IS NULL
    UNION ALL SELECT global_seq, 'generation_back' FROM steps
              WHERE NOT malformed AND NOT prior.malformed AND generation < prior.generation
    UNION ALL SELECT global_seq, 'generation_repeat' FROM steps
              WHERE NOT malformed AND NOT prior.malformed AND generation = prior.generation
    UNION ALL SELECT global_seq, 'time_back' FROM steps WHERE last_update < prior.last_update
    UNION ALL SELECT global_seq, 'resurrected' FROM steps WHERE prior.deleted AND NOT deleted
) USING (global_seq)
