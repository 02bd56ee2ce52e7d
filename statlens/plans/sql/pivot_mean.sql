SELECT brand,
       avg(horsepower) FILTER (age_class = 'like_new') AS like_new,
       avg(horsepower) FILTER (age_class = 'mid_age') AS mid_age,
       avg(horsepower) FILTER (age_class = 'aged') AS aged,
       avg(horsepower) FILTER (age_class = 'vintage') AS vintage
FROM used_cars WHERE brand IS NOT NULL GROUP BY brand
