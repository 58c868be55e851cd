WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT doc_id, source, md5(body) AS document, line,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        regexp_extract_all(lower(line), '[a-z0-9\x{80}-\x{10FFFF}]+') AS terms
    FROM (SELECT doc_id, source, body, unnest(string_split(body, chr(10))) AS line FROM texts)
), judged_lines AS (
    SELECT *, len(terms) > 0 AND count(DISTINCT document) OVER (PARTITION BY source, terms)
        > greatest(5, least(1000, 0.005 * count(DISTINCT document) OVER (PARTITION BY source)))
        AS removed
    FROM lines
), by_lines AS (
    SELECT doc_id,
        count(*) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0)
            AS n_dup_lines,
        count(*) FILTER (removed) AS n_removed_lines,
        sum(if(removed, line_words, 0))::BIGINT AS n_removed_words
    FROM judged_lines GROUP BY 1
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeating
    FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
        range(5) AS steps (step)
    GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
    coalesce(repeating, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT (base_failed OR depleted) AS kept, n_removed_lines, n_removed_words, depleted
FROM (
    SELECT *, n_removed_lines > 0 AND len(words) - n_removed_words < greatest(10, 0.2 * len(words))
        AS depleted
    FROM texts JOIN by_lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
