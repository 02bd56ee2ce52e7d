WITH bought AS (
    SELECT order_id, e.product AS product, arg_max(e.quantity, place) AS quantity
    FROM (SELECT order_id, unnest(basket) AS e, generate_subscripts(basket, 1) AS place FROM shop_orders)
    WHERE e.product IS NOT NULL AND e.quantity IS NOT NULL GROUP BY ALL
), firsts AS (
    SELECT order_id, count(product)::INT AS n_keys, min(product) AS first_key,
           coalesce(arg_min(quantity, product), 0) AS first_quantity
    FROM shop_orders LEFT JOIN bought USING (order_id) WHERE basket IS NOT NULL GROUP BY order_id
), edited AS (
    SELECT order_id, product, quantity
    FROM bought JOIN firsts USING (order_id) WHERE product NOT IN (first_key, 'voucher')
    UNION ALL
    SELECT order_id, 'voucher', 1 FROM firsts
)
SELECT order_id, n_keys, first_key, first_quantity, list(product ORDER BY quantity, product) AS products,
       list(quantity ORDER BY quantity) AS quantities
FROM firsts JOIN edited USING (order_id) GROUP BY ALL
