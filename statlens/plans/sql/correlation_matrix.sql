WITH measures AS (
    SELECT ['dep_delay', 'arr_delay', 'air_time', 'plane_age', 'seats', 'origin_precip', 'origin_visib',
            'dest_precip', 'dest_visib'] AS names,
           [if(isfinite(v), v, NULL) FOR v IN [dep_delay, arr_delay, air_time, plane_age, seats, origin_precip,
                                               origin_visib, dest_precip, dest_visib]] AS cells,
           unnest(['pairwise', 'listwise']) AS deletion
    FROM flights
), pairs AS (
    SELECT deletion, var_a, x, unnest(names) AS var_b, unnest(cells) AS y,
           deletion = 'pairwise' OR list_count(cells) = 9 AS usable
    FROM (SELECT *, unnest(names) AS var_a, unnest(cells) AS x FROM measures)
), masked AS (
    SELECT deletion, var_a, var_b, if(usable AND y IS NOT NULL, x, NULL) AS a,
           if(usable AND x IS NOT NULL, y, NULL) AS b
    FROM pairs
)
SELECT deletion, var_a, var_b, count(a) AS n, covar_samp(a, b) AS covariance,
       if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS r
FROM masked GROUP BY ALL
