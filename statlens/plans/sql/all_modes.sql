WITH tied AS (
    SELECT brand, column_name, mode, count(*) AS n
    FROM (SELECT brand, unnest(['price', 'model_name', 'accident']) AS column_name,
                 unnest([price::VARCHAR, model_name, accident::VARCHAR]) AS mode
          FROM used_cars)
    WHERE mode IS NOT NULL
    GROUP BY brand, column_name, mode
    QUALIFY n = max(n) OVER (PARTITION BY brand, column_name)
)
SELECT *, count(*) OVER (PARTITION BY brand, column_name) AS n_modes FROM tied
