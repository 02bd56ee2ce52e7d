SELECT carrier, sched_dep::DATE AS dep_date, count(*) AS n, count(*) - count(x) AS n_missing,
       avg(x) AS mean, min(x) AS min, max(x) AS max, stddev_samp(x) AS sd
FROM (SELECT *, if(isfinite(dep_delay), dep_delay, NULL) AS x FROM flights) GROUP BY ALL
