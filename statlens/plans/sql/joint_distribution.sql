WITH points AS (
    SELECT income::DOUBLE AS x, annual_spend::DOUBLE AS y, min(x) OVER () AS x0, max(x) OVER () - x0 AS dx,
           min(y) OVER () AS y0, max(y) OVER () - y0 AS dy,
           if(dx = 0, 0, least(floor(30 * (x - x0) / dx), 29))::INT AS x_bin,
           if(dy = 0, 0, least(floor(30 * (y - y0) / dy), 29))::INT AS y_bin
    FROM shoppers WHERE income IS NOT NULL AND annual_spend IS NOT NULL
)
SELECT CASE WHEN y_bin IS NULL THEN 'x' WHEN x_bin IS NULL THEN 'y' ELSE 'joint' END AS panel, x_bin, y_bin,
       min(x0) + x_bin * min(dx) / 30 AS x_low, min(y0) + y_bin * min(dy) / 30 AS y_low, count(*) AS n
FROM points GROUP BY GROUPING SETS ((x_bin, y_bin), (x_bin), (y_bin))
