SELECT DISTINCT request_id, id, rev, appid, dbname, replica, received_at AS offered_at
FROM offered_revs o ANTI JOIN revstore USING (appid, dbname, id, rev)
WHERE NOT EXISTS (
    FROM pushed_docs p
    WHERE NOT p.new_edits AND p.appid = o.appid AND p.dbname = o.dbname AND p.id = o.id
      AND p.rev = o.rev
      AND p.received_at BETWEEN o.received_at AND o.received_at + INTERVAL 10 MINUTE
)
