WITH offers AS (
    SELECT car_id, brand, age_class FROM used_cars
    WHERE brand IN ('velmora', 'korvath', 'ostrel') AND age_class IS NOT NULL
), grid AS (
    SELECT brand, count(*) AS total, unnest((SELECT list(DISTINCT age_class) FROM offers)) AS age_class
    FROM offers GROUP BY brand
)
SELECT brand, age_class, count(car_id) AS n,
       (sum(n) OVER (PARTITION BY brand ORDER BY age_class) - n)::BIGINT AS n_lower, n_lower + n AS n_upper,
       100 * n / total AS percent, 100 * n_lower / total AS percent_lower, 100 * n_upper / total AS percent_upper
FROM grid LEFT JOIN offers USING (brand, age_class) GROUP BY brand, age_class, total
