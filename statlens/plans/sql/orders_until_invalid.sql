WITH amounts AS (
    SELECT shopper_id, order_id, amount_text, try_cast(amount_text AS DOUBLE) AS number,
           if(regexp_full_match(amount_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(number),
              number, NULL) AS amount,
           bool_or(amount IS NULL) OVER (PARTITION BY shopper_id ORDER BY order_id) AS stopped
    FROM shop_orders
)
SELECT shopper_id, count(*) AS n_orders, count(*) FILTER (NOT stopped) AS n_processed,
       coalesce(sum(amount) FILTER (NOT stopped), 0) AS total, min(order_id) FILTER (stopped) AS stopped_order_id,
       first(amount_text ORDER BY order_id) FILTER (stopped) AS stopped_text, NOT bool_or(stopped) AS completed
FROM amounts GROUP BY shopper_id
