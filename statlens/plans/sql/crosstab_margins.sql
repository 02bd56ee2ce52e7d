WITH offers AS (
    SELECT car_id, brand, age_class FROM used_cars WHERE brand IS NOT NULL AND age_class IS NOT NULL
), grid AS (
    SELECT brand, unnest((SELECT list(DISTINCT age_class) FROM offers)) AS age_class FROM offers GROUP BY brand
), counts AS (
    SELECT ['cell', 'row_total', 'column_total', 'grand_total'][grouping(brand, age_class) + 1] AS cell_kind,
           brand, age_class, count(car_id) AS n
    FROM grid LEFT JOIN offers USING (brand, age_class) GROUP BY CUBE (brand, age_class) HAVING count(*) > 0
)
SELECT *, 100 * n / max(n) OVER () AS percent_total, 100 * n / max(n) OVER (PARTITION BY brand) AS percent_row,
       100 * n / max(n) OVER (PARTITION BY age_class) AS percent_column
FROM counts
