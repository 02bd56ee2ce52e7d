SELECT post_date, hashtag, count(*) AS n
FROM (SELECT posted_at::DATE AS post_date, unnest(regexp_extract_all(body, '#[\p{L}\p{Nd}]+')) AS hashtag
      FROM (SELECT DISTINCT * FROM posts))
GROUP BY ALL
