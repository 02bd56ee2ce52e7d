WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
),
starts AS (
    SELECT lang, unnest(list_transform(range(1, len(words) + 1), lambda i: words[i:i + 2])) AS run
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
),
phrases AS (
    SELECT lang, run[1:length] AS words, count(*) AS f
    FROM (SELECT lang, run, unnest(range(1, len(run) + 1)) AS length FROM starts)
    GROUP BY ALL
),
candidates AS (
    SELECT lang, words, f AS a FROM phrases WHERE len(words) > 1 AND f >= 10
),
fragments AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a AS longer FROM candidates WHERE len(words) = 3
),
cuts AS (
    SELECT lang, words, a, unnest(range(1, len(words))) AS k
    FROM candidates c
    WHERE NOT EXISTS (FROM fragments s WHERE s.lang = c.lang AND s.words = c.words AND 100 * s.longer >= 50 * c.a)
),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
           (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN phrases head ON head.lang = c.lang AND head.words = c.words[1:k]
    JOIN phrases rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
