WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT *, place + 7 <= size AS whole, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM split)
), judged AS (
    SELECT *, whole AND count(*) OVER (PARTITION BY doc_id, passage) > 1 AS repeated FROM windows
), covered AS (
    SELECT doc_id FROM judged
    QUALIFY bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING)
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(*) FROM covered WHERE covered.doc_id = split.doc_id) AS n_repeat_words,
    len(words) < 20
        OR 100 * (SELECT count(*) FROM covered WHERE covered.doc_id = split.doc_id) > 30 * len(words) AS base_failed
FROM split
