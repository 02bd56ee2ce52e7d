WITH points AS (
    SELECT shopper_id,
           (income - avg(income) OVER ()) / coalesce(nullif(stddev_pop(income) OVER (), 0), 1) AS x,
           (annual_spend - avg(annual_spend) OVER ()) / coalesce(nullif(stddev_pop(annual_spend) OVER (), 0), 1) AS y
    FROM shoppers WHERE income IS NOT NULL AND annual_spend IS NOT NULL
),
assigned AS (
    SELECT shopper_id, x, y, segment
    FROM points, (VALUES (1, -0.6, -0.4), (2, 1.0, 2.4), (3, 1.3, -0.3)) AS centres(segment, cx, cy)
    QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY (x - cx) ** 2 + (y - cy) ** 2, segment) = 1
),
means AS (
    SELECT a.shopper_id, a.segment, b.segment AS other, avg(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2)) AS distance
    FROM assigned a JOIN assigned b ON a.shopper_id != b.shopper_id
    GROUP BY ALL
),
judged AS (
    SELECT shopper_id, segment,
           min(distance) FILTER (other = segment) AS own_distance,
           min(distance) FILTER (other != segment) AS other_distance,
           coalesce((other_distance - own_distance) / greatest(other_distance, own_distance), 0) AS silhouette
    FROM means GROUP BY shopper_id, segment
)
SELECT *, avg(silhouette) OVER () AS mean_silhouette FROM judged WHERE other_distance IS NOT NULL
