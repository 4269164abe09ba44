SELECT appid, dbname, id, e.rev, e.generation,
       coalesce(s.stored_generation, 0) AS stored_generation,
       coalesce(s.stored_generation, 0) <= e.generation AS accepted,
       accepted AND (c.rev IS NULL OR (e.generation, e.rev) > (c.generation, c.rev))
           AS accepted_strict
FROM edits e LEFT JOIN stored_generations s USING (appid, dbname, id)
LEFT JOIN current_revs c USING (appid, dbname, id)
QUALIFY row_number() OVER (
    PARTITION BY appid, dbname, id ORDER BY e.generation DESC, e.rev DESC) = 1
