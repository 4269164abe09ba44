SELECT pos, batch_id, appid, dbname, id,
       CASE WHEN NOT p.new_edits THEN 'replicated' WHEN starts_with(id, '_local/') THEN 'local'
            ELSE 'unauthorized' END AS route,
       CASE WHEN NOT p.new_edits THEN op END AS op
FROM pushes p
