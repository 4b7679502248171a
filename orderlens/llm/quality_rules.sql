-- The quality measures and verdicts, from a row for each word and a row for each line.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           string_split(body, chr(10)) AS lines
    FROM documents
),
windows AS (
    SELECT node, place, string_agg(word, ' ') OVER five_words AS phrase
    FROM (SELECT node, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW five_words AS (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five_words = 5
),
repeated_windows AS (FROM windows QUALIFY count(*) OVER (PARTITION BY node, phrase) > 1),
repeats AS (
    SELECT node, count(DISTINCT covered) AS repeated
    FROM (SELECT node, unnest(range(place, place + 5)) AS covered FROM repeated_windows)
    GROUP BY ALL
),
judged_lines AS (
    SELECT node, line, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word,
           length(line) <= 160 AS is_short, greatest(length(line) / 40, 1) AS allowed,
           CASE
               WHEN NOT has_word THEN NULL
               WHEN is_short AND trim(lower(line), e' \t\r.:…«»<>') IN (
                        'about us', 'back to top', 'contact us', 'home', 'log in', 'menu',
                        'next page', 'previous page', 'read more', 'sign in', 'sign up',
                        'skip to content')
                    OR len(regexp_extract_all(line, '[|›·•]| [>»] ')) > allowed THEN 'navigation'
               WHEN is_short AND regexp_matches(lower(line), concat_ws('|',
                        'all rights reserved', 'cookie policy', 'copyright \(c\)',
                        'enable javascript', 'licensed under', 'lorem ipsum', 'privacy policy',
                        'spdx-license-identifier', 'subscribe to our newsletter',
                        'terms of service', 'terms of use', 'uses? cookies', '©'))
                   THEN 'boilerplate'
               WHEN NOT regexp_matches(right(rtrim(line, ' '), 80),
                                       '[.!?…:;؟।]["''”’»)\]]*([\x20\x09-\x0D]|$)|[。！？]')
                    OR len(regexp_extract_all(line, '[!?#*$%&@^~]{2,}')) > allowed
                   THEN 'punctuation'
           END AS broken
    FROM (SELECT node, unnest(lines) AS line FROM texts)
),
cleaning AS (
    SELECT node,
           count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
           count(*) FILTER (broken = 'navigation') AS n_navigation_lines,
           count(*) FILTER (broken = 'boilerplate') AS n_boilerplate_lines,
           count(*) FILTER (broken = 'punctuation') AS n_punctuation_lines,
           coalesce(sum(length(line)) FILTER (broken IS NOT NULL), 0)::BIGINT AS removed_chars,
           coalesce(sum(length(line) + 1) FILTER (broken IS NULL) - 1, 0)::BIGINT AS clean_chars
    FROM judged_lines GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND 2 * removed_chars <= length(body) AS kept,
       n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, removed_chars, clean_chars
FROM texts JOIN cleaning USING (node) LEFT JOIN repeats USING (node)
