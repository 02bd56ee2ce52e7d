WITH features AS (
    SELECT shopper_id, country, income, annual_spend, if(isfinite(x1), x1, NULL) AS score FROM shoppers
)
SELECT shopper_id,
       (income - avg(income) OVER ()) / coalesce(nullif(stddev_pop(income) OVER (), 0), 1) AS z_income,
       (annual_spend - avg(annual_spend) OVER ()) / coalesce(nullif(stddev_pop(annual_spend) OVER (), 0), 1) AS z_spend,
       (score - avg(score) OVER ()) / coalesce(nullif(stddev_pop(score) OVER (), 0), 1) AS z_x1,
       income - avg(income) OVER () AS income_centred,
       income - avg(income) OVER (PARTITION BY country) AS income_vs_country
FROM features
