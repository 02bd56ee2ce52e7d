WITH names AS (
    SELECT carrier, first(airline_name ORDER BY airline_id DESC) AS name FROM airlines GROUP BY carrier
)
SELECT coalesce(name, 'unknown') AS airline, year(sched_dep)::INT AS dep_year, quarter(sched_dep)::INT AS dep_quarter,
       count(*) AS n_flights, avg(dep_delay) FILTER (isfinite(dep_delay)) AS mean_dep_delay,
       avg(arr_delay) FILTER (isfinite(arr_delay)) AS mean_arr_delay
FROM flights LEFT JOIN names USING (carrier) GROUP BY ALL
