WITH delays AS (
    SELECT origin, arr_delay, row_number() OVER (PARTITION BY origin ORDER BY arr_delay) - 1 AS i,
           count(*) OVER (PARTITION BY origin) AS n
    FROM flights WHERE isfinite(arr_delay)
),
gaps AS (
    SELECT origin, epoch_us(sched_dep) - lag(epoch_us(sched_dep)) OVER (PARTITION BY origin ORDER BY sched_dep) AS gap
    FROM flights WHERE sched_dep IS NOT NULL
)
SELECT origin, 'trimmed_mean' AS statistic, 1 AS position, n, avg(arr_delay) AS number_value, NULL::TEXT AS text_value
FROM delays WHERE i >= n // 10 AND i < n - n // 10 GROUP BY ALL
UNION ALL
SELECT origin, 'tenth_mean', (10 * i // n + 1)::INT, n, avg(arr_delay), NULL FROM delays GROUP BY ALL
UNION ALL
SELECT origin, 'longest_gap', 1, count(*), max(gap) / 1e6, NULL FROM gaps GROUP BY origin
UNION ALL
SELECT origin, 'middle_plane', 1, count(*), NULL, list(tailnum ORDER BY tailnum)[(count(*) + 1) // 2]
FROM flights WHERE tailnum IS NOT NULL GROUP BY origin
