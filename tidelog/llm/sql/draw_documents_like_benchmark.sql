-- Importance weights of the documents towards the benchmark, and the ranks of the tenth drawn.
WITH RECURSIVE texts AS (
    SELECT doc_id, text, false AS in_target FROM documents
    UNION ALL
    SELECT NULL, text, true FROM benchmark
), words AS MATERIALIZED (
    SELECT doc_id, in_target, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), shifted(byte, bits, value) AS (
    -- The table of CRC-32; 3988292384 is its reflected polynomial.
    SELECT range, 0, range FROM range(256)
    UNION ALL
    SELECT byte, bits + 1, xor(value >> 1, (value & 1) * 3988292384) FROM shifted WHERE bits < 8
), crc AS (
    SELECT list(value ORDER BY byte) AS steps FROM shifted WHERE bits = 8
), hashed AS (
    SELECT word, xor(list_reduce(
               [('0x' || digits)::BIGINT FOR digits IN regexp_extract_all(hex(word), '..')],
               lambda state, byte: xor(state >> 8, steps[xor(state & 255, byte) + 1]),
               4294967295), 4294967295) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM words), crc
), counts AS (
    SELECT bucket, count_if(NOT in_target)::DOUBLE AS s, count_if(in_target)::DOUBLE AS t
    FROM words JOIN hashed USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000)
                                   / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(*) AS features, sum(gain)::BIGINT AS gained
    FROM words JOIN hashed USING (word) JOIN gains USING (bucket)
    WHERE NOT in_target GROUP BY doc_id
), scored AS (
    SELECT doc_id, coalesce(features, 0) AS n_features, coalesce(gained, 0) AS weight,
           ('0x' || substr(sha256('2024:' || doc_id), 1, 8))::BIGINT::DOUBLE AS draw,
           weight + floor(-1000 * ln(-ln((draw + 0.5) / 4294967296)))::BIGINT AS score,
           n_features >= 20 AS takes_part
    FROM documents LEFT JOIN weights USING (doc_id)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY takes_part ORDER BY score DESC, doc_id) AS place,
           count(*) OVER (PARTITION BY takes_part) AS entrants
    FROM scored
)
SELECT doc_id, n_features, weight, score,
       CASE WHEN takes_part AND place <= 10 * entrants // 100 THEN place END AS rank
FROM placed
