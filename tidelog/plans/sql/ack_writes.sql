SELECT pos, batch_id, id, rev, error IS NULL AS ok, error
FROM pushed_docs JOIN save_errors USING (pos)
WHERE NOT new_edits
