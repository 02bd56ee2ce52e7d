SELECT token, count(*) AS n, weight, n * weight AS cumulated
FROM (SELECT lower(unnest(regexp_extract_all(body, '\p{L}+'))) AS token FROM posts)
JOIN word_lists ON term = token
WHERE list_name = 'sentiment' AND isfinite(weight)
GROUP BY token, weight
