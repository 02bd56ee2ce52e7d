WITH prices AS (
    SELECT brand, price::DOUBLE AS x, x - avg(x) OVER (PARTITION BY brand) AS d FROM used_cars
)
SELECT brand, count(*) AS n, count(*) - count(x) AS n_missing, median(x) AS median, min(x) AS min, max(x) AS max,
       round_even(10 * quantile_cont(x, 0.25), 0) / 10 AS q1, round_even(10 * quantile_cont(x, 0.75), 0) / 10 AS q3,
       q3 - q1 AS iqr, q1 - 1.5 * iqr AS fence_low, q3 + 1.5 * iqr AS fence_high,
       round_even(100 * sum(x) / count(x), 0) / 100 AS mean, round(stddev_samp(x), 2) AS sd,
       round(avg(d ** 3) / nullif(stddev_samp(x), 0) ** 3, 2) AS skewness,
       round(avg(d ** 4) / nullif(stddev_samp(x), 0) ** 4 - 3, 2) AS excess_kurtosis,
       ['left', 'normal', 'right'][sign(skewness) + 2] AS skew_label,
       ['flat', 'normal', 'peaked'][sign(excess_kurtosis) + 2] AS peak_label
FROM prices GROUP BY brand
