-- Quoted benchmark text, by joining every window of the documents with those of the items.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, is_item, doc_id, item_id::VARCHAR AS item_id,
           -- A piece is a word with the separators before it.
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[\x00-\x2F\x3A-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS pieces,
           len(pieces) AS n_words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id, text FROM benchmark
    )
),
words AS (
    SELECT node, is_item, item_id, n_words, place,
           regexp_extract(piece, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS word,
           sum(length(piece)) OVER (PARTITION BY node ORDER BY place) AS word_end
    FROM (
        SELECT * EXCLUDE pieces, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM texts
    )
),
widths AS (SELECT DISTINCT least(n_words, 13) AS width FROM texts WHERE is_item AND n_words > 0),
windows AS (
    SELECT node, is_item, item_id, place, width, string_agg(word, ' ') OVER (
               PARTITION BY node, width ORDER BY place
               ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
    FROM words JOIN widths ON NOT is_item OR width = least(n_words, 13)
    QUALIFY place + width - 1 <= n_words
),
quotes AS (
    SELECT doc.node, item.item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM windows doc JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
),
hit_words AS (
    SELECT *, place - row_number() OVER (PARTITION BY node ORDER BY place) AS stretch
    FROM words SEMI JOIN quotes USING (node, place)
),
stretches AS (
    SELECT node, stretch, count(*) AS hits,
           min(word_end - length(word)) || ':' || max(word_end) AS span
    FROM hit_words GROUP BY ALL
),
hits AS (
    SELECT node, sum(hits) AS hits, string_agg(span, ',' ORDER BY stretch) AS spans
    FROM stretches GROUP BY ALL
),
items AS (SELECT node, list_sort(list_distinct(list(item_id))) AS ids FROM quotes GROUP BY ALL)
SELECT doc_id, n_words, coalesce(hits, 0)::BIGINT AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(spans, '') AS hit_spans
FROM texts LEFT JOIN hits USING (node) LEFT JOIN items USING (node)
WHERE NOT is_item
