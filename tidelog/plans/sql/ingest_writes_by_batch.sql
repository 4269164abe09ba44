WITH sent AS (SELECT * FROM edits JOIN app_dbs USING (appid, dbname) JOIN save_errors USING (pos)),
remaining AS (
    SELECT * FROM sent ANTI JOIN revstore USING (appid, dbname, id, rev) WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY appid, dbname, id, rev ORDER BY batch_id, pos) = 1
),
entries AS (
    SELECT pos,
           CASE WHEN rank() OVER (PARTITION BY appid, dbname, id, batch_id
                                  ORDER BY generation DESC, rev DESC) > 1 THEN 'superseded'
                WHEN generation < stored_generation THEN 'stale'
                WHEN EXISTS (FROM remaining e
                             WHERE e.appid = r.appid AND e.dbname = r.dbname AND e.id = r.id
                               AND e.batch_id < r.batch_id AND e.generation > r.generation)
                THEN 'stale' ELSE 'applied' END AS verdict,
           coalesce(head, 0) + row_number() OVER (PARTITION BY appid, dbname ORDER BY batch_id, pos)
               AS seq
    FROM remaining r LEFT JOIN heads USING (appid, dbname)
    LEFT JOIN stored_generations USING (appid, dbname, id)
)
SELECT pos, batch_id, appid, dbname, id, rev,
       coalesce(replace(error, 'batch_failed', 'failed'), verdict, 'replay') AS outcome, seq
FROM sent LEFT JOIN entries USING (pos)
