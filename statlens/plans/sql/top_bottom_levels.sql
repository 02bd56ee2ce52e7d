WITH counts AS (
    SELECT model_name, count(*) AS n, count(*) OVER () AS n_levels
    FROM used_cars WHERE model_name IS NOT NULL GROUP BY model_name
)
SELECT 'top' AS side, (row_number() OVER (ORDER BY n DESC, model_name))::INT AS position, *
FROM counts QUALIFY position <= 20
UNION ALL
SELECT 'bottom', (row_number() OVER (ORDER BY n, model_name))::INT AS position, * FROM counts QUALIFY position <= 20
