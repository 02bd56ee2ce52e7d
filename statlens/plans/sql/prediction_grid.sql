WITH extent AS (
    SELECT min(x1) - 1 AS lo1, max(x1) + 1 AS hi1, avg(x1) AS mean1, if(min(x1) < max(x1), stddev_pop(x1), 1) AS sd1,
           min(x2) - 1 AS lo2, max(x2) + 1 AS hi2, avg(x2) AS mean2, if(min(x2) < max(x2), stddev_pop(x2), 1) AS sd2,
           unnest(range(90000)) AS cell
    FROM shoppers WHERE isfinite(x1) AND isfinite(x2) HAVING count(*) > 0
)
SELECT (cell // 300)::INT AS i, (cell % 300)::INT AS j, lo1 + i * (hi1 - lo1) / 299 AS x1, lo2 + j
       * (hi2 - lo2) / 299 AS x2,
       1.5 * (x1 - mean1) / sd1 - 2 * (x2 - mean2) / sd2 AS score, (score > 0)::INT AS predicted,
       abs(score) < 1 AS in_margin
FROM extent
