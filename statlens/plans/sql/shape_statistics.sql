WITH delays AS (
    SELECT dest, arr_delay AS x, x - avg(x) OVER (PARTITION BY dest) AS d FROM flights WHERE isfinite(arr_delay)
), moments AS (
    SELECT dest, count(*) AS n, mode(x ORDER BY x) AS mode, median(x) AS median, avg(x) AS mean,
           if(min(x) < max(x), avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS g,
           if(min(x) < max(x), avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS k
    FROM delays GROUP BY dest
)
SELECT dest, n, g AS skew_moment, k AS kurt_moment,
       if(n >= 3, g * sqrt(n * (n - 1)) / (n - 2), NULL) AS skew_adjusted,
       if(n >= 4, ((n + 1) * k + 6) * (n - 1) / ((n - 2) * (n - 3)), NULL) AS kurt_adjusted,
       g * ((n - 1) / n) ** 1.5 AS skew_sample, (k + 3) * (1 - 1 / n) ** 2 - 3 AS kurt_sample,
       CASE WHEN mode < median AND median < mean THEN 'right'
            WHEN mode > median AND median > mean THEN 'left' ELSE 'none' END AS direction
FROM moments
