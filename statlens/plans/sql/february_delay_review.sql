WITH february AS (
    SELECT flight_id, dest AS destination, carrier AS airline,
           if(isfinite(dep_delay), dep_delay, NULL) AS departure_delay,
           if(isfinite(arr_delay), arr_delay, NULL) AS arrival_delay, departure_delay - arrival_delay AS delay_gap
    FROM flights WHERE month(sched_dep) = 2
)
SELECT (row_number() OVER (ORDER BY delay_gap DESC NULLS LAST, flight_id))::INT AS position, *,
       count(*) FILTER (departure_delay IS NULL) OVER () AS n_missing_departure,
       count(*) FILTER (arrival_delay IS NULL) OVER () AS n_missing_arrival,
       count(*) FILTER (delay_gap IS NULL) OVER () AS n_missing_gap
FROM february QUALIFY position <= 5
