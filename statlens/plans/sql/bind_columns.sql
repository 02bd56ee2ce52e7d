WITH ranked AS (
    SELECT fuel, car_id, price, row_number() OVER (PARTITION BY fuel ORDER BY price, car_id) AS position
    FROM used_cars WHERE price IS NOT NULL
)
SELECT position, p.car_id AS petrol_car_id, p.price AS petrol_price, d.car_id AS diesel_car_id, d.price AS diesel_price
FROM ranked p JOIN ranked d USING (position) WHERE p.fuel = 'petrol' AND d.fuel = 'diesel'
