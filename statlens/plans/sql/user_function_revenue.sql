WITH revenues AS (
    SELECT branch, e.unit_price * coalesce(e.quantity, 1) AS x
    FROM (SELECT branch, unnest(basket) AS e FROM shop_orders) WHERE isfinite(e.unit_price)
)
SELECT branch, unnest(['total', 'mean', 'max', 'min']) AS statistic, unnest([sum(x), avg(x), max(x), min(x)]) AS value
FROM revenues GROUP BY branch
