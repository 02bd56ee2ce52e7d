WITH kept AS (
    SELECT brand, gearbox, horsepower::DOUBLE AS x, min(x) OVER () AS lo, max(x) OVER () AS hi
    FROM used_cars
    WHERE gearbox IS NOT NULL AND horsepower IS NOT NULL
      AND brand IN (SELECT brand FROM used_cars WHERE brand IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
), counts AS (
    SELECT brand, gearbox, if(hi = lo, 0, least(floor(20 * (x - lo) / (hi - lo)), 19)) AS bin, count(*) AS n
    FROM kept GROUP BY ALL
)
SELECT brand, gearbox, bin::INT AS bin, lo + bin * (hi - lo) / 20 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 20 AS bin_high, coalesce(n, 0) AS n
FROM (SELECT DISTINCT brand, gearbox, lo, hi, unnest(range(20)) AS bin FROM kept)
LEFT JOIN counts USING (brand, gearbox, bin)
