SELECT brand,
       count(*) FILTER (fuel = 'petrol' AND gearbox = 'manual') AS a,
       count(*) FILTER (fuel = 'petrol' AND gearbox = 'automatic') AS b,
       count(*) FILTER (fuel = 'diesel' AND gearbox = 'manual') AS c,
       count(*) FILTER (fuel = 'diesel' AND gearbox = 'automatic') AS d,
       (a * d - b * c) / nullif(sqrt((a + b)::DOUBLE * (c + d) * (a + c) * (b + d)), 0) AS phi,
       a * d / nullif(b * c, 0) AS odds_ratio, (a * d - b * c) / nullif(a * d + b * c, 0) AS yule_q
FROM used_cars WHERE fuel IN ('petrol', 'diesel') AND gearbox IN ('manual', 'automatic')
GROUP BY ROLLUP (brand) HAVING brand IS NOT NULL OR grouping(brand) = 1
