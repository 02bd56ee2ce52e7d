WITH offers AS (
    SELECT car_id, brand, price, quantile_cont(price, 0.25) OVER own AS q1, quantile_cont(price, 0.75) OVER own AS q3
    FROM used_cars WINDOW own AS (PARTITION BY brand)
)
SELECT car_id, brand, price, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high,
       if(price < fence_low, 'low', 'high') AS side
FROM offers WHERE price NOT BETWEEN fence_low AND fence_high
