WITH delays AS (
    SELECT carrier, arr_delay AS delay,
           quantile_cont(arr_delay, [0.05, 0.25, 0.5, 0.75, 0.95]) OVER (PARTITION BY carrier) AS q
    FROM flights WHERE isfinite(arr_delay)
),
judged AS (SELECT *, delay BETWEEN q[2] - 1.5 * (q[4] - q[2]) AND q[4] + 1.5 * (q[4] - q[2]) AS usual FROM delays)
SELECT carrier, count(*) AS n, median(abs(delay - q[3])) AS median_deviation,
       avg(least(greatest(delay, q[1]), q[5])) AS winsorised_mean,
       avg(usual::INT) AS usual_share, avg(delay) FILTER (usual) AS usual_mean
FROM judged GROUP BY carrier
