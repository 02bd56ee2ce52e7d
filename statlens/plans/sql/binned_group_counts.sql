WITH kept AS (
    SELECT brand, body_type, price FROM used_cars
    WHERE price IS NOT NULL
      AND brand IN (SELECT brand FROM used_cars WHERE brand IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
      AND body_type IN (SELECT body_type FROM used_cars WHERE body_type IS NOT NULL
                        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
), edges AS (
    SELECT DISTINCT round(unnest(quantile_cont(price, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])), 6) AS edge,
           min(price) AS lo
    FROM kept
), binned AS (
    SELECT brand, body_type, (SELECT 1 + count(*) FROM edges WHERE edge > lo AND edge < price)::INT AS bin FROM kept
)
SELECT CASE WHEN bin IS NULL THEN 'brand_body' WHEN brand IS NULL THEN 'bin_body'
            WHEN body_type IS NULL THEN 'bin_brand' ELSE 'bin_brand_body' END AS view_name,
       bin, brand, body_type, count(*) AS n
FROM binned GROUP BY GROUPING SETS ((bin, brand, body_type), (bin, brand), (bin, body_type), (brand, body_type))
