WITH parsed AS (
    SELECT *, try_cast(body AS JSON) AS fields, (fields -> '$.attendance')::VARCHAR AS crowd
    FROM accepted_edits WHERE starts_with(id, 'matches/')
),
effective AS (
    SELECT * FROM parsed
    WHERE deleted OR json_type(fields) = 'OBJECT'
      AND list_has_all(['VARCHAR', 'NULL'], json_type(fields, ['$.score', '$.home', '$.away']))
      AND (coalesce(crowd, 'null') = 'null'
           OR regexp_full_match(crowd, '-?[0-9]+') AND try_cast(crowd AS INT) IS NOT NULL)
)
SELECT *, false AS written FROM app_matches ANTI JOIN effective USING (appid, dbname, id)
UNION ALL
SELECT appid, dbname, id, fields ->> '$.score', fields ->> '$.home', fields ->> '$.away',
       try_cast(crowd AS INT), TIMESTAMPTZ '2025-03-10 00:00:00+00', true
FROM effective WHERE NOT deleted
