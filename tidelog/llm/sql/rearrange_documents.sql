-- Each document's fill-in-the-middle form, from its list of tokens.
WITH tokenized AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS tokens,
           len(tokens) AS n,
           [('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS draws
    FROM documents
), pieces AS (
    SELECT doc_id, n, whole,
           least(draws[1] % (n + 1), draws[2] % (n + 1)) AS first_cut,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS second_cut,
           coalesce(array_to_string(tokens[1:first_cut], ''), '') AS prefix,
           coalesce(array_to_string(tokens[first_cut + 1:second_cut], ''), '') AS middle,
           coalesce(array_to_string(tokens[second_cut + 1:n], ''), '') AS suffix,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
                WHEN draws[4] % 100 < 20 THEN 'spm'
                ELSE 'psm' END AS form
    FROM tokenized
)
SELECT doc_id, n, form,
       CASE WHEN form != 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form != 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM pieces
