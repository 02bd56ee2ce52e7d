WITH counted AS (
    SELECT *, dep_delay > 15 AS late, lag(dep_delay > 15) OVER schedule AS after_late,
           count(*) FILTER (dep_delay <= 15) OVER schedule AS run_no, sum(dep_delay) OVER schedule AS so_far
    FROM flights WHERE isfinite(dep_delay) AND seats > 0
    WINDOW schedule AS (PARTITION BY origin ORDER BY sched_dep, flight_id)
),
spells AS (
    SELECT *, count(*) FILTER (late) OVER (PARTITION BY origin, run_no) AS run,
           so_far - least(min(so_far) OVER (PARTITION BY origin ORDER BY sched_dep, flight_id), 0) AS spell
    FROM counted
)
SELECT origin, count(*) AS n, sum(dep_delay * seats) / sum(seats) AS delay_per_seat, max(run) AS longest_late_run,
       avg(late::INT) FILTER (after_late) AS follow_on_share, max(spell) AS worst_spell
FROM spells GROUP BY origin
