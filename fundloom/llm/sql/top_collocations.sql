WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM pieces
), counts AS (
    SELECT lang, [w1, w2, w3][:size] AS words, count(*) AS f
    FROM places, (VALUES (1), (2), (3)) sizes(size)
    WHERE [w1, w2, w3][size] IS NOT NULL
    GROUP BY ALL
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), inside AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, a FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates c
    WHERE NOT EXISTS (
        FROM inside i WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.a >= 50 * c.a)
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, l.f AS l, r.f AS r,
        (1000000::HUGEINT * a * a // (l.f::HUGEINT * r.f))::BIGINT AS score
    FROM cuts c
    JOIN counts l ON l.lang = c.lang AND l.words = c.words[:k]
    JOIN counts r ON r.lang = c.lang AND r.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
