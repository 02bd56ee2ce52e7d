WITH adverts AS (
    SELECT horsepower, 2019 - reg_year::BIGINT AS age,
           replace(regexp_replace(trim(price_text, ' '), '^\$', ''), ',', '') AS amount,
           if(regexp_full_match(amount, '[0-9]+(\.[0-9]+)?'), try_cast(amount AS DOUBLE) * 0.83, NULL) AS euros
    FROM raw_cars
), kept AS (
    SELECT CASE WHEN age < 3 THEN 1 WHEN age <= 10 THEN 2 WHEN age <= 15 THEN 3 ELSE 4 END AS band_code,
           horsepower AS x, min(x) OVER () AS lo, max(x) OVER () AS hi
    FROM adverts WHERE euros > 500 AND euros < 10000 AND horsepower > 50 AND horsepower < 150 AND age IS NOT NULL
), counts AS (
    SELECT band_code, if(hi = lo, 0, least(floor(10 * (x - lo) / (hi - lo)), 9)) AS bin, count(*) AS n
    FROM kept GROUP BY ALL
)
SELECT ['like_new', 'mid_age', 'aged', 'vintage'][band_code] AS band, band_code, bin::INT AS bin,
       lo + bin * (hi - lo) / 10 AS bin_low, coalesce(n, 0) AS n
FROM (SELECT DISTINCT band_code, lo, hi, unnest(range(10)) AS bin FROM kept) LEFT JOIN counts USING (band_code, bin)
