-- Leaves out: record
SELECT * FROM (
    SELECT appid, dbname, 'teams' AS table_name, id, last_update FROM app_teams
    UNION ALL SELECT appid, dbname, 'matches', id, last_update FROM app_matches
)
WHERE last_update > TIMESTAMPTZ '2025-03-03 00:00:00+00'
