SELECT car_id, price, horsepower, avg(price) OVER () AS mean_price, avg(horsepower) OVER () AS mean_horsepower
FROM used_cars QUALIFY price < mean_price AND horsepower > mean_horsepower
