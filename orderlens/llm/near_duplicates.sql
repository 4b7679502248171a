-- Classes of near copies, from the exact overlap of all pairs of texts that share a shingle.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS found,
           if(len(found) > 0, found, ['']) AS words,
           greatest(len(words) - 4, 1) AS size
    FROM documents
),
words AS (
    SELECT node, size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
shingles AS (
    SELECT node, size, string_agg(word, ' ') OVER five_words AS shingle
    FROM words
    WINDOW five_words AS (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= size
),
bags AS (SELECT node, size, shingle, count(*) AS weight FROM shingles GROUP BY ALL),
pairs AS MATERIALIZED (
    SELECT a.node, b.node AS other, a.size + b.size AS sizes,
           sum(least(a.weight, b.weight)) AS shared
    FROM bags a JOIN bags b USING (shingle)
    GROUP BY ALL
),
reached AS (
    SELECT node, node AS other FROM texts
    UNION
    SELECT reached.node, pairs.other
    FROM reached JOIN pairs ON pairs.node = reached.other
    WHERE 5 * shared >= 4 * (sizes - shared)
)
SELECT own.doc_id, min(linked.doc_id) AS class_id, own.doc_id <> class_id AS is_duplicate
FROM reached
JOIN texts own ON own.node = reached.node
JOIN texts linked ON linked.node = reached.other
GROUP BY own.node, own.doc_id
