WITH points AS (
    SELECT min(least(truth, estimate)) OVER () AS lo, max(greatest(truth, estimate)) OVER () - lo AS span,
           if(span = 0, 0, least(floor(30 * (truth - lo) / span), 29))::INT AS x_bin,
           if(span = 0, 0, least(floor(30 * (estimate - lo) / span), 29))::INT AS y_bin
    FROM price_predictions WHERE isfinite(truth) AND isfinite(estimate)
)
SELECT CASE WHEN y_bin IS NULL THEN 'x' WHEN x_bin IS NULL THEN 'y' ELSE 'joint' END AS panel, x_bin, y_bin,
       min(lo) + x_bin * min(span) / 30 AS x_low, min(lo) + y_bin * min(span) / 30 AS y_low, count(*) AS n
FROM points GROUP BY GROUPING SETS ((x_bin, y_bin), (x_bin), (y_bin))
