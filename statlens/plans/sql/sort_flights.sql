SELECT row_number() OVER (ORDER BY dest, delay DESC NULLS LAST, flight_id) AS position, flight_id, dest,
       delay AS dep_delay
FROM (SELECT *, if(isfinite(dep_delay), dep_delay, NULL) AS delay FROM flights)
