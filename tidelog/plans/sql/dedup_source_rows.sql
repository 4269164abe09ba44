SELECT appid, dbname, id, arrival_no, last_update, record,
       count(*) OVER document AS deliveries, count(DISTINCT last_update) OVER document AS versions,
       max(last_update) OVER document > last_update AS out_of_order
FROM usable_polls
WINDOW document AS (PARTITION BY appid, dbname, id)
QUALIFY arrival_no = max(arrival_no) OVER document
