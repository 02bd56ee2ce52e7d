SELECT carrier, unnest(['tailnum', 'dep_delay', 'arr_delay', 'air_time']) AS column_name, count(*) AS n,
       n - unnest([count(tailnum), count(*) FILTER (isfinite(dep_delay)), count(*) FILTER (isfinite(arr_delay)),
                   count(*) FILTER (isfinite(air_time))]) AS n_missing
FROM flights GROUP BY carrier
