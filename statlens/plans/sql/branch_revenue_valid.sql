WITH amounts AS (
    SELECT branch, try_cast(amount_text AS DOUBLE) AS number,
           if(regexp_full_match(amount_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(number),
              number, NULL) AS amount
    FROM shop_orders
)
SELECT branch, count(amount) AS n_valid, count(*) - count(amount) AS n_invalid, coalesce(sum(amount), 0) AS revenue,
       sum(revenue) OVER () AS overall_revenue
FROM amounts GROUP BY branch
