WITH offers AS (SELECT *, greatest(25 - length(brand), 0) AS room FROM used_cars)
SELECT car_id, printf('Euro %9.2f', price::DOUBLE) AS price_label, format('{:,}', price) AS price_grouped,
       printf('%+.1f', horsepower::DOUBLE - 100) AS hp_signed, printf('%.1f%%', 100 * km::DOUBLE / 150) AS km_percent,
       brand || repeat(' ', room) AS brand_left, repeat(' ', room) || brand AS brand_right,
       repeat('+', room // 2) || brand || repeat('+', room - room // 2) AS brand_centred,
       brand || ' costs ' || price_grouped || ' euros' AS sentence
FROM offers
