-- Leaves out: rev
WITH latest AS (
    SELECT * FROM (
        SELECT appid, dbname, id, 'teams' AS table_name, last_update FROM app_teams
        UNION ALL SELECT appid, dbname, id, 'matches', last_update FROM app_matches
    ) SEMI JOIN app_dbs USING (appid, dbname)
    WHERE last_update IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY appid, dbname, id ORDER BY last_update DESC, table_name = 'teams' DESC) = 1
)
SELECT *, row_number() OVER (PARTITION BY appid, dbname ORDER BY last_update, id) AS seq,
       count(*) OVER (PARTITION BY appid, dbname) AS last_seq
FROM latest
