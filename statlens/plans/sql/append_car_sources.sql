SELECT 'used' AS source, car_id AS source_id, brand, horsepower, age::BIGINT AS age FROM used_cars
UNION ALL
SELECT 'raw', crawl_id, brand, horsepower, 2021 - reg_year::BIGINT FROM raw_cars
