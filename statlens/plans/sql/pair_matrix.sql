WITH bodies AS (
    SELECT * FROM used_cars
    WHERE body_type IN (SELECT body_type FROM used_cars WHERE body_type IS NOT NULL
                        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
), kept AS (
    SELECT * FROM bodies
    WHERE brand IN (SELECT brand FROM bodies WHERE brand IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
), numbers AS (
    SELECT car_id, number, x, min(x) OVER (PARTITION BY number) AS lo, max(x) OVER (PARTITION BY number) AS hi
    FROM (SELECT car_id, unnest(['price', 'km']) AS number, unnest([price, km])::DOUBLE AS x FROM kept)
), categories AS (
    SELECT car_id, unnest(['body_type', 'brand']) AS category, unnest([body_type, brand]) AS level FROM kept
)
SELECT 'price' AS var_a, 'km' AS var_b, NULL::VARCHAR AS level_a, brand AS level_b, 'r' AS statistic,
       if(isfinite(corr(price, km)), corr(price, km), NULL) AS value
FROM kept GROUP BY ROLLUP (brand)
UNION ALL
SELECT number, category, NULL, level, unnest(['q1', 'median', 'q3']), unnest(quantile_cont(x, [0.25, 0.5, 0.75]))
FROM numbers JOIN categories USING (car_id) GROUP BY number, category, level
UNION ALL
SELECT 'body_type', 'brand', body_type, brand, 'count', count(*) FROM kept GROUP BY ALL
UNION ALL
SELECT category, category, level, NULL, 'count', count(*) FROM categories GROUP BY ALL
UNION ALL
SELECT number, number, if(hi = lo, 0, least(floor(20 * (x - lo) / (hi - lo)), 19))::INT::VARCHAR, NULL, 'count',
       count(*)
FROM numbers WHERE x IS NOT NULL GROUP BY ALL
