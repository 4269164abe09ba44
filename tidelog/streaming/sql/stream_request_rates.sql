SELECT appid, dbname, route,
       date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS requests, count(*) FILTER (replica IS NULL) AS anonymous,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT * FROM sync_requests)
GROUP BY ALL
