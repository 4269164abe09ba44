-- Leaves out: json_value
WITH members AS (
    SELECT p.* EXCLUDE (kind), split_part(p.id, '/', 1) AS collection, m.key AS field,
           m.value ->> '$' AS spelled,
           CASE WHEN m.type = 'VARCHAR' THEN 'string'
                WHEN m.type = 'BOOLEAN' THEN 'boolean'
                WHEN m.type IN ('ARRAY', 'OBJECT') THEN 'json'
                WHEN m.type != 'DOUBLE' AND try_cast(spelled AS BIGINT) IS NOT NULL THEN 'integer'
                ELSE 'double' END AS value_kind
    FROM usable_polls p, json_each(try_cast(p.record AS JSON)) m
    WHERE m.key NOT IN ('id', 'last_update') AND m.type != 'NULL'
),
typed_columns AS (
    SELECT collection, field, value_kind, min((polled_at AT TIME ZONE 'UTC')::DATE) AS added_on
    FROM members GROUP BY ALL
),
latest AS (
    SELECT appid, dbname, id, split_part(id, '/', 1) AS collection, max(arrival_no) AS arrival_no
    FROM usable_polls GROUP BY ALL
)
SELECT appid, dbname, id, field, value_kind AS kind, collection, added_on,
       if(value_kind = 'string', spelled, NULL) AS string_value,
       if(value_kind = 'boolean', spelled, NULL)::BOOLEAN AS boolean_value,
       if(value_kind = 'integer', spelled, NULL)::BIGINT AS integer_value,
       if(value_kind = 'double', spelled, NULL)::DOUBLE AS double_value
FROM latest JOIN typed_columns USING (collection)
LEFT JOIN (SELECT arrival_no, field, value_kind, spelled FROM members)
    USING (arrival_no, field, value_kind)
