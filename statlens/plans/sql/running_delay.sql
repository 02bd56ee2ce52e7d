SELECT flight_id, dest, row_number() OVER so_far AS step_no, sum(arr_delay) OVER so_far AS running_total,
       arr_delay - lag(arr_delay) OVER so_far AS difference
FROM flights WHERE isfinite(arr_delay) WINDOW so_far AS (PARTITION BY dest ORDER BY sched_dep, flight_id)
