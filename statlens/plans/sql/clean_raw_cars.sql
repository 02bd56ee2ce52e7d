WITH adverts AS (
    SELECT *, if(reg_year BETWEEN 1900 AND 2021, reg_year, NULL) AS valid_year, avg(valid_year) OVER () AS mean_year,
           replace(regexp_replace(trim(price_text, ' '), '^\$', ''), ',', '') AS amount,
           regexp_replace(translate(odometer_text, ', ', ''), 'km$', '') AS distance
    FROM raw_cars
)
SELECT crawl_id, brand, horsepower, coalesce(valid_year, round_even(mean_year, 0))::INT AS reg_year,
       valid_year IS NULL AS year_imputed,
       if(regexp_full_match(distance, '[0-9]{1,9}'), try_cast(distance AS INT), NULL) AS odometer_km,
       if(regexp_full_match(amount, '[0-9]+(\.[0-9]+)?'), try_cast(amount AS DOUBLE) * 0.89, NULL) AS price_eur
FROM adverts WHERE price_text IS NOT NULL
