SELECT shopper_id, count(*) AS n_posts, string_agg(body, ' | ' ORDER BY posted_at, post_id) AS history
FROM (SELECT DISTINCT * FROM posts WHERE shopper_id IS NOT NULL AND body IS NOT NULL)
GROUP BY shopper_id
