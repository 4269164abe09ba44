WITH sized AS (SELECT *, count(*) OVER (PARTITION BY appid, dbname) < 5000000 AS pooled FROM app_records)
SELECT appid, dbname, id, last_update, body,
       left(md5(appid || '/' || dbname),
            if(pooled, greatest(ceil(log(16, count(*) OVER (PARTITION BY pooled) / 5000000)), 1), 12)::INT)
           AS tenant_group,
       DATE '1970-01-01' + (floor(epoch_us(last_update) / 86400e6 / 14) * 14 + 13)::INT AS updated_until
FROM sized
