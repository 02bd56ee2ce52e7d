WITH lists AS (
    SELECT order_id, [e FOR e IN basket IF e.product IS NOT NULL] AS entries, [e.product FOR e IN entries] AS p,
           list_sort([{price: coalesce(entries[i].unit_price, 'nan'::DOUBLE), place: i} FOR i IN range(1, len(p) + 1)])
               AS priced
    FROM shop_orders WHERE basket IS NOT NULL
)
SELECT order_id, len(p)::INT AS n_products, p[1] AS first_product, p[-1] AS last_product,
       nullif(len([x FOR x IN p IF x = p[-1]]), 0)::INT AS last_count, list_position(p, p[-1]) - 1 AS last_first_at,
       p[2:3] AS middle, [p[i] FOR i IN range(1, len(p) + 1, 2)] AS every_second,
       [e.product FOR e IN entries IF e.quantity > 1] AS multiples,
       [p[i] FOR i IN range(1, len(p) + 1) IF i != list_position(p, p[-1])] AS removed,
       p[:-2][:1] || ['flyer'] || p[:-2][2:] || ['bag', 'receipt'] AS edited, [p[e.place] FOR e IN priced] AS by_price
FROM lists
