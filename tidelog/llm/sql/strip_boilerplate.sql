WITH lines AS (
    SELECT doc_id, source, number, line, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, number)
), hosts AS (
    SELECT source, count(*) AS total FROM documents GROUP BY source
), boilerplate AS (
    SELECT source, bare, true AS goes
    FROM lines JOIN hosts USING (source)
    WHERE bare <> ''
    GROUP BY source, bare, total
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / total > 0.02::DOUBLE
), cleaned AS (
    SELECT doc_id, count(goes) AS lines_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (source, bare)
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(lines_dropped, 0) AS lines_dropped
FROM documents LEFT JOIN cleaned USING (doc_id)
