SELECT appid, dbname, id, p.rev,
       CASE WHEN stored_generation IS NULL THEN 'unknown_id'
            WHEN is_logged IS NULL THEN 'unknown_rev'
            WHEN p.rev IS DISTINCT FROM c.rev THEN 'not_current' WHEN c.deleted THEN 'deleted'
            ELSE 'no_record' END AS cause,
       count(DISTINCT request_id) AS requests
FROM requested_pairs p ANTI JOIN servable_revs USING (appid, dbname, id, rev)
LEFT JOIN logged_revs USING (appid, dbname, id, rev)
LEFT JOIN stored_generations USING (appid, dbname, id)
LEFT JOIN current_revs c USING (appid, dbname, id)
GROUP BY ALL
