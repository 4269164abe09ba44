WITH RECURSIVE worded AS (
    SELECT doc_id,
        regexp_replace(text, '[\x{e00}-\x{eff}\x{1000}-\x{109f}\x{1780}-\x{17ff}'
                             || '\x{3040}-\x{30ff}\x{3400}-\x{9fff}]', ' \0 ', 'g') AS spaced,
        regexp_extract_all(replace(lower(spaced), 'ß', 'ss'), '[\pL\pM\pN]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    UNION
    SELECT a.doc_id, b.doc_id
    FROM documents a JOIN documents b ON a.text = b.text AND a.doc_id <> b.doc_id
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, min(other) AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
    doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
