SELECT hashtag, count(*) AS n, count(DISTINCT post_id) AS n_posts
FROM (SELECT post_id, unnest(regexp_extract_all(body, '#[\p{L}\p{Nd}]+')) AS hashtag FROM posts)
GROUP BY hashtag
