WITH counts AS (
    SELECT word, count(*) AS n, (sum(n) OVER ())::BIGINT AS n_words, count(*) OVER () AS n_distinct
    FROM (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{Nd}_]+')) AS word FROM documents) GROUP BY word
)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS position, *
FROM counts WHERE length(word) > 6 QUALIFY position <= 30
