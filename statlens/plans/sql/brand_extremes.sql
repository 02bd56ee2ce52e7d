SELECT brand, count(*) AS n, min(age) AS age_min, max(age) AS age_max,
       min(horsepower) AS horsepower_min, max(horsepower) AS horsepower_max,
       min(price) AS price_min, max(price) AS price_max,
       first(car_id ORDER BY price, car_id) FILTER (price IS NOT NULL) AS cheapest_car_id,
       first(car_id ORDER BY price DESC, car_id) FILTER (price IS NOT NULL) AS dearest_car_id
FROM used_cars GROUP BY brand
