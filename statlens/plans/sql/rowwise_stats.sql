WITH cells AS (
    SELECT shopper_id, x, x - avg(x) OVER (PARTITION BY shopper_id) AS d
    FROM (SELECT shopper_id, unnest([beer_servings, wine_servings, spirit_servings, cider_servings])::DOUBLE AS x
          FROM shoppers)
)
SELECT shopper_id, count(x)::INT AS n, coalesce(sum(x), 0) AS total, min(x) AS min, max(x) AS max, avg(x) AS mean,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, stddev_samp(x) AS sd,
       CASE WHEN n >= 3 THEN if(sd = 0, 0, skewness(d)) END AS skewness,
       CASE WHEN n >= 4 THEN if(sd = 0, 0, kurtosis(d)) END AS kurtosis
FROM cells GROUP BY shopper_id
