WITH revenues AS (
    SELECT branch, e.department AS department, e.unit_price * e.quantity AS x
    FROM (SELECT branch, unnest(basket) AS e FROM shop_orders)
)
SELECT branch,
       coalesce(sum(x) FILTER (department = 'bakery' AND isfinite(x)), 0) AS bakery,
       coalesce(sum(x) FILTER (department = 'dairy' AND isfinite(x)), 0) AS dairy,
       coalesce(sum(x) FILTER (department = 'grocery' AND isfinite(x)), 0) AS grocery
FROM revenues GROUP BY branch
