WITH offers AS (
    SELECT brand, price::DOUBLE AS x, quantile_cont(x, 0.25) OVER own AS q1, quantile_cont(x, 0.75) OVER own AS q3,
           x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM used_cars WHERE price IS NOT NULL AND brand IS NOT NULL WINDOW own AS (PARTITION BY brand)
)
SELECT brand, (row_number() OVER (ORDER BY avg(x), brand))::INT AS position, (count(*) OVER ())::INT AS n_groups,
       count(*) AS n, avg(x) AS mean, q1, median(x) AS median, q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       (SELECT avg(price) FROM used_cars) AS overall_mean
FROM offers GROUP BY brand, q1, q3
QUALIFY position <= 5 OR position > n_groups - 5
