WITH figures AS (
    SELECT gearbox, accident, count(*) AS n, avg(price) AS mean, stddev_samp(price) AS sd,
        quantile_cont(price::DOUBLE, [0, 0.25, 0.5, 0.75, 1]) AS q
    FROM used_cars
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT gearbox, accident, 'single' AS kind,
    unnest(['count', 'mean', 'sd', 'median']) AS statistic, unnest([n, mean, sd, q[3]]) AS value
FROM figures
UNION ALL
SELECT gearbox, accident, 'summary',
    unnest(['min', 'q1', 'median', 'mean', 'q3', 'max']), unnest([q[1], q[2], q[3], mean, q[4], q[5]])
FROM figures
