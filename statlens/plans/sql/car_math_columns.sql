SELECT car_id, price / nullif(horsepower, 0) AS price_per_hp, horsepower::BIGINT * horsepower AS hp_squared,
       sqrt(if(horsepower >= 0, horsepower, NULL)) AS hp_root, ln(if(price > 0, price, NULL)) AS log_price,
       abs(age::BIGINT - 10) AS age_gap, exp(-age_gap / 10) AS decay,
       (((age::BIGINT - 10) % 3 + 3) % 3)::INT AS age_mod,
       round_even(price / 1000, 0)::INT AS price_thousands,
       CASE WHEN price < 500 THEN 500 WHEN price > 10000 THEN 10000 ELSE price END AS price_clipped,
       [v::BIGINT + 8 FOR v IN [horsepower, price, age, km]] AS plus_eight,
       [v > 50 FOR v IN [horsepower, price, age, km]] AS over_fifty
FROM used_cars
