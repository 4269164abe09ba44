SELECT appid, dbname, id, min(polled_at) AS first_polled_at
FROM polls ANTI JOIN revstore USING (appid, dbname, id)
WHERE id IS NOT NULL GROUP BY ALL
