WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(amount_text, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(trim(amount_text, ' ') AS DOUBLE) END AS number
    FROM shop_orders
)
SELECT order_id,
    CASE WHEN isfinite(number) THEN number END AS amount,
    try_cast(trunc(amount) AS INTEGER) AS whole_euros,
    len(basket) > 0 AS has_items,
    has_items::INTEGER AS has_items_no,
    whole_euros::VARCHAR AS euros_text,
    shopper_id::VARCHAR AS shopper_text,
    ordered_at::DATE AS ordered_on
FROM parsed
