WITH figures AS (
    SELECT if(grouping(carrier) = 1, 'all', 'carrier') AS scope, carrier,
           count(*) AS n, count(x) AS n_valid, count(*) - count(x) AS n_missing,
           mode(x ORDER BY x) AS mode, avg(x) AS mean, min(x) AS min, max(x) AS max, stddev_samp(x) AS sd,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           list(x) AS xs
    FROM (SELECT carrier, if(isfinite(dep_delay), dep_delay, NULL) AS x FROM flights)
    GROUP BY ROLLUP (carrier)
), shaped AS (
    SELECT *, if(min < max, list_avg([(x - mean) ** 2 FOR x IN xs]), NULL) AS m2,
           list_avg([(x - mean) ** 3 FOR x IN xs]) / m2 ** 1.5 AS g,
           list_avg([(x - mean) ** 4 FOR x IN xs]) / m2 ** 2 AS kurtosis
    FROM figures
)
SELECT scope, carrier, n, n_valid, n_missing, mode, mean, min, max, sd, q1, median, q3,
       q3 - q1 AS iqr, q1 - 1.5 * iqr AS fence_low, q3 + 1.5 * iqr AS fence_high,
       if(abs(g) < 1e-9, 0, g) AS skewness, kurtosis,
       ['left', 'symmetric', 'right'][sign(skewness) + 2] AS skew_label,
       CASE WHEN kurtosis > 3 + 1e-9 THEN 'peaked' WHEN kurtosis IS NOT NULL THEN 'flat' END AS peak_label
FROM shaped
