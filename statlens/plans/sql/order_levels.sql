SELECT flight_no, count(*) AS n,
       (row_number() OVER (ORDER BY min(flight_id)))::INT AS by_appearance,
       (row_number() OVER (ORDER BY count(*) DESC, flight_no))::INT AS by_frequency,
       (row_number() OVER (ORDER BY flight_no))::INT AS by_value,
       (row_number() OVER (ORDER BY avg(delay) NULLS LAST, flight_no))::INT AS by_mean,
       (row_number() OVER (ORDER BY max(delay) NULLS LAST, flight_no))::INT AS by_max
FROM (SELECT *, if(isfinite(arr_delay), arr_delay, NULL) AS delay FROM flights WHERE flight_no IS NOT NULL)
GROUP BY flight_no
