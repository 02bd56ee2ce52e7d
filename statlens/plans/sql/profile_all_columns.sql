SELECT column_name, 'numeric' AS kind, count(*) AS n, count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct,
       mode(x ORDER BY x)::VARCHAR AS mode, sum(x)::DOUBLE AS total, avg(x) AS mean, min(x)::DOUBLE AS min,
       max(x)::DOUBLE AS max, stddev_samp(x) AS sd_sample, stddev_pop(x) AS sd_population,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
FROM (SELECT unnest(['horsepower', 'price', 'age', 'km']) AS column_name, unnest([horsepower, price, age, km]) AS x
      FROM used_cars)
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, 'categorical' AS kind, count(*) AS n, count(*) - count(x) AS n_missing,
       count(DISTINCT x) AS n_distinct, mode(x ORDER BY x) AS mode
FROM (SELECT unnest(['brand', 'model_name', 'body_type', 'gearbox', 'fuel', 'accident', 'age_class']) AS column_name,
             unnest([brand, model_name, body_type, gearbox, fuel, accident::VARCHAR, age_class]) AS x
      FROM used_cars)
GROUP BY column_name
