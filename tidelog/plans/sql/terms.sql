-- Terms that the statements of the jobs' results share. DuckDB SQL over the input tables.
WITH
log AS (
    SELECT *,
           row_number() OVER (PARTITION BY appid, dbname ORDER BY global_seq) AS seq,
           NOT regexp_full_match(split_part(rev, '-', 1), '[0-9]{1,18}') AS malformed,
           CASE WHEN malformed THEN 0 ELSE split_part(rev, '-', 1)::BIGINT END AS generation
    FROM revstore
),
heads AS (SELECT appid, dbname, count(*) AS head FROM revstore GROUP BY ALL),
current_revs AS (
    SELECT * FROM log WHERE applied
    QUALIFY row_number() OVER (PARTITION BY appid, dbname, id ORDER BY seq DESC) = 1
),
stored_generations AS (
    SELECT appid, dbname, id, max(generation) AS stored_generation FROM log GROUP BY ALL
),
logged_revs AS (SELECT DISTINCT appid, dbname, id, rev, true AS is_logged FROM revstore),
marks AS (
    SELECT appid, dbname, arg_max(checkpoint_ts, seq) AS mark
    FROM feed_checkpoints LEFT JOIN heads USING (appid, dbname)
    WHERE checkpoint_ts IS NOT NULL AND seq <= coalesce(head, 0)
    GROUP BY ALL
),
uncaptured_records AS (
    SELECT r.*, c.rev AS current_rev, c.last_update AS logged_update,
           coalesce(c.generation, 0) + 1 AS next_generation
    FROM app_records r LEFT JOIN current_revs c USING (appid, dbname, id)
    WHERE c.rev IS NULL OR r.last_update IS DISTINCT FROM c.last_update
),
object_records AS (
    SELECT *, try_cast(body AS JSON) AS fields FROM app_records WHERE json_type(fields) = 'OBJECT'
),

poll_members AS (
    SELECT *,
           try_cast(record AS JSON) AS fields,
           CASE WHEN json_type(fields, '$.id') = 'VARCHAR' THEN fields ->> '$.id' END AS id,
           fields ->> '$.last_update' AS spelled,
           CASE WHEN json_type(fields, '$.last_update') = 'VARCHAR' THEN 'text'
                WHEN json_type(fields, '$.last_update') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN 'number' ELSE 'none' END AS kind
    FROM polled_rows
),
poll_times AS (
    SELECT *,
           CASE WHEN kind = 'number' THEN
                    make_timestamp(trunc(try_cast(spelled AS DECIMAL(24, 12)) * 1000000)::BIGINT)
                WHEN regexp_full_match(
                    spelled, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))')
                THEN try_cast(spelled AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                WHEN regexp_full_match(spelled, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
                THEN try_cast(spelled AS TIMESTAMP)
                WHEN spelled LIKE '___, %' THEN try_strptime(spelled[6:], '%d %b %Y %H:%M:%S GMT')
                ELSE try_strptime(spelled, ['%b %-d %Y %H:%M:%S', '%b %-d %Y']) END AS utc_time
    FROM poll_members
),
polls AS (
    SELECT arrival_no, appid, dbname, polled_at, record, id, kind,
           CASE WHEN year(utc_time) BETWEEN 1 AND 9999 THEN utc_time AT TIME ZONE 'UTC' END
               AS last_update
    FROM poll_times
),
usable_polls AS (SELECT * FROM polls WHERE id IS NOT NULL AND last_update IS NOT NULL),

pushes AS (
    SELECT * REPLACE (coalesce(deleted, false) AS deleted),
           coalesce(regexp_full_match(split_part(rev, '-', 1), '[0-9]{1,18}'), false)
               AS well_formed,
           CASE WHEN well_formed THEN split_part(rev, '-', 1)::BIGINT ELSE 0 END AS generation,
           CASE WHEN deleted THEN 'delete' WHEN rev LIKE '1-%' THEN 'create' ELSE 'update' END AS op
    FROM pushed_docs
),
edits AS (SELECT * FROM pushes WHERE NOT new_edits AND id IS NOT NULL AND well_formed),
unlogged_edits AS (
    SELECT * FROM edits
    SEMI JOIN app_dbs USING (appid, dbname) ANTI JOIN revstore USING (appid, dbname, id, rev)
    QUALIFY row_number() OVER (PARTITION BY appid, dbname, id, rev ORDER BY pos) = 1
),
winning_edits AS (
    SELECT * FROM unlogged_edits
    QUALIFY row_number() OVER (
        PARTITION BY appid, dbname, id ORDER BY generation DESC, rev DESC) = 1
),
accepted_edits AS (
    SELECT * FROM winning_edits LEFT JOIN stored_generations USING (appid, dbname, id)
    WHERE generation >= coalesce(stored_generation, 0)
),
save_errors AS (
    SELECT pos,
           CASE WHEN status IS NULL OR status >= 400 THEN 'batch_failed'
                WHEN len(list_filter(results, lambda r: r.id = p.id AND NOT r.ok)) > 0
                THEN 'refused' END AS error
    FROM pushed_docs p LEFT JOIN save_replies USING (batch_id)
),

local_versions AS (
    SELECT *, CASE WHEN regexp_full_match(split_part(rev, '-', 1), '[0-9]{1,18}')
                   THEN split_part(rev, '-', 1)::BIGINT ELSE 0 END AS generation
    FROM localdocs
),
latest_local AS (
    SELECT * FROM local_versions
    QUALIFY row_number() OVER (
        PARTITION BY appid, dbname, id ORDER BY generation DESC, rev DESC, doc DESC) = 1
),
cursors AS (
    SELECT appid, dbname, id[:4] AS direction, id[6:] AS replica,
           (try_cast(doc AS JSON) -> '$.last_seq')::VARCHAR AS spelled,
           CASE WHEN regexp_full_match(spelled, '[0-9]{1,18}') THEN spelled::BIGINT ELSE 0 END
               AS saved
    FROM latest_local WHERE id[:5] IN ('pull/', 'push/')
),
floors AS (
    SELECT appid, dbname, min(saved) AS lowest FROM cursors WHERE direction = 'pull' GROUP BY ALL
),

held_revs AS (
    SELECT *,
           regexp_full_match(split_part(rev, '-', 1), '[0-9]{1,18}') AS well_formed,
           CASE WHEN well_formed THEN split_part(rev, '-', 1)::BIGINT ELSE 0 END AS generation
    FROM replica_revs
),
replica_winners AS (
    SELECT * FROM held_revs
    QUALIFY row_number() OVER (
        PARTITION BY appid, dbname, replica, id ORDER BY generation DESC, rev DESC) = 1
),
replicas AS (
    SELECT appid, dbname, replica, max(local_seq) AS local_head FROM replica_revs GROUP BY ALL
),

request_bodies AS (
    SELECT *,
           try_cast(payload AS JSON) AS body,
           json_type(body, '$.docs') = 'ARRAY'
               AND list_has_all(['OBJECT'], json_type(body, '$.docs[*]')) AS has_docs
    FROM (SELECT *, count(*) AS copies FROM sync_requests GROUP BY ALL)
),
requests AS (
    SELECT *, coalesce(CASE route
        WHEN 'info' THEN true
        WHEN '_local' THEN payload IS NOT NULL
        WHEN '_changes' THEN regexp_full_match(coalesce(since, ''), '[0-9]{0,18}')
            AND regexp_full_match(coalesce(page_limit, ''), '[0-9]{0,18}')
        WHEN '_revs_diff' THEN json_type(body) = 'OBJECT'
            AND list_has_all(['ARRAY'], json_type(body, '$.*'))
            AND list_has_all(['VARCHAR'], json_type(body, '$.*[*]'))
        WHEN '_all_docs' THEN coalesce(payload, '') = ''
            OR json_type(body) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(body, '$[*]'))
        WHEN '_bulk_get' THEN has_docs AND len(body -> '$.docs[*]') = len(list_filter(
            json_extract(body, '$.docs[*]'),
            lambda d: json_type(d, '$.id') = 'VARCHAR' AND json_type(d, '$.rev') = 'VARCHAR'))
        WHEN '_bulk_docs' THEN has_docs
            AND coalesce(json_type(body, '$.new_edits'), 'BOOLEAN') = 'BOOLEAN'
    END, false) AS well_formed
    FROM request_bodies
),
feed_reads AS (
    SELECT request_id, appid, dbname, replica, received_at,
           coalesce(try_cast(since AS BIGINT), 0) AS since,
           coalesce(try_cast(page_limit AS BIGINT), 100) AS page_limit
    FROM requests WHERE route = '_changes' AND well_formed
),
listed_ids AS (
    SELECT request_id, appid, dbname, route, unnest(body ->> '$[*]') AS id,
           (generate_subscripts(body ->> '$[*]', 1) - 1)::INT AS item_index
    FROM requests WHERE route = '_all_docs' AND well_formed
),
requested_pairs AS (
    SELECT request_id, appid, dbname, route,
           unnest(body ->> '$.docs[*].id') AS id, unnest(body ->> '$.docs[*].rev') AS rev,
           (generate_subscripts(body ->> '$.docs[*]', 1) - 1)::INT AS item_index
    FROM requests WHERE route = '_bulk_get' AND well_formed
),
offered_lists AS (
    SELECT request_id, appid, dbname, route, replica, received_at,
           unnest(json_keys(body)) AS id, unnest(body -> '$.*') ->> '$[*]' AS revs
    FROM requests WHERE route = '_revs_diff' AND well_formed
),
offered_revs AS (
    SELECT * EXCLUDE (revs), unnest(revs) AS rev,
           (generate_subscripts(revs, 1) - 1)::INT AS item_index
    FROM offered_lists
),
request_documents AS (
    SELECT request_id, appid, dbname,
           (body ->> '$.new_edits') IS DISTINCT FROM 'false' AS new_edits,
           unnest(body -> '$.docs[*]') AS doc,
           (generate_subscripts(body -> '$.docs[*]', 1) - 1)::INT AS doc_index
    FROM requests WHERE route = '_bulk_docs' AND well_formed
),
tenant_sizes AS (SELECT appid, dbname, count(*) / 1000000 AS parts FROM app_records GROUP BY ALL),
pool_digits AS (
    SELECT greatest(ceil(log(16, sum(parts))), 1)::INT AS digits FROM tenant_sizes WHERE parts < 1
),
document_parts AS (
    SELECT appid, dbname, id,
           left(left(md5(appid || '/' || dbname), 12) || md5(id),
                if(parts >= 1, 12 + ceil(log2(parts) / 4)::INT, (FROM pool_digits))) AS part
    FROM (SELECT appid, dbname, id FROM app_records UNION SELECT appid, dbname, id FROM pushed_docs)
    LEFT JOIN tenant_sizes USING (appid, dbname)
),
streamed_winners AS (
    FROM (
        SELECT * FROM edits
        SEMI JOIN app_dbs USING (appid, dbname) ANTI JOIN revstore USING (appid, dbname, id, rev)
        QUALIFY row_number() OVER (PARTITION BY appid, dbname, id, rev ORDER BY batch_id, pos) = 1
    )
    LEFT JOIN stored_generations USING (appid, dbname, id)
    WHERE generation >= coalesce(stored_generation, 0)
    QUALIFY row_number() OVER (
        PARTITION BY appid, dbname, id ORDER BY generation DESC, batch_id DESC, rev DESC) = 1
),
servable_revs AS (
    SELECT appid, dbname, id, rev, body, true AS served
    FROM current_revs JOIN app_records USING (appid, dbname, id)
)
