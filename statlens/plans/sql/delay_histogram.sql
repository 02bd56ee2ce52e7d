WITH delays AS (
    SELECT dep_delay AS x FROM flights WHERE isfinite(dep_delay)
), stats AS (
    SELECT least(count(DISTINCT x), 100) AS k, min(x) - if(k = 1, 0.5, 0) AS lo, max(x) + if(k = 1, 0.5, 0) AS hi,
           count(*) AS total, avg(x) AS mean, median(x) AS median, mode(x ORDER BY x) AS mode
    FROM delays
), counts AS (
    SELECT (SELECT least(floor(k * (x - lo) / (hi - lo)), k - 1) FROM stats) AS bin, count(*) AS n
    FROM delays GROUP BY 1
)
SELECT bin::INT AS bin, lo + bin * (hi - lo) / k AS bin_low, lo + (bin + 1) * (hi - lo) / k AS bin_high,
       coalesce(n, 0) AS n, coalesce(n, 0) / (total * (hi - lo) / k) AS density, mean, median, mode
FROM (SELECT *, unnest(range(k)) AS bin FROM stats) LEFT JOIN counts USING (bin)
