WITH numbers AS (
    SELECT fuel, unnest(['horsepower', 'price', 'age', 'km']) AS column_name, unnest([horsepower, price, age, km]) AS x
    FROM used_cars
), categories AS (
    SELECT fuel, unnest(['gearbox', 'age_class']) AS column_name, unnest([gearbox, age_class]) AS level FROM used_cars
)
SELECT fuel, column_name, unnest(['min', 'q1', 'median', 'mean', 'q3', 'max', 'missing']) AS statistic,
       NULL::VARCHAR AS level,
       unnest([min(x), quantile_cont(x, 0.25), median(x), avg(x), quantile_cont(x, 0.75), max(x), count(*) - count(x)])
           AS value
FROM numbers GROUP BY fuel, column_name
UNION ALL
SELECT fuel, column_name, 'count', level, count(*) FROM categories WHERE level IS NOT NULL GROUP BY ALL
UNION ALL
SELECT fuel, column_name, 'missing', NULL, count(*) - count(level) FROM categories GROUP BY ALL
