WITH delays AS (
    SELECT dest, x, quantile_cont(x, 0.25) OVER own AS q1, median(x) OVER own AS median,
           quantile_cont(x, 0.75) OVER own AS q3, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM (SELECT unnest([dest, NULL]) AS dest, arr_delay AS x FROM flights WHERE isfinite(arr_delay))
    WINDOW own AS (PARTITION BY dest)
)
SELECT dest, (row_number() OVER (ORDER BY dest IS NOT NULL, median, dest) - 1)::INT AS position, count(*) AS n,
       q1, median, q3, min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM delays GROUP BY dest, q1, median, q3
