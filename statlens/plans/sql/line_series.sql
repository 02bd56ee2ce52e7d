SELECT carrier, sched_dep::DATE AS dep_date,
       (row_number() OVER (PARTITION BY carrier ORDER BY dep_date))::INT AS point_no,
       count(*) AS n, avg(dep_delay) AS mean_delay
FROM flights WHERE carrier IS NOT NULL AND isfinite(dep_delay) GROUP BY carrier, dep_date
