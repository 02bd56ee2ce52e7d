SELECT car_id, lower(trim(brand, ' ')) AS brand,
       if(class IN ('like_new', 'mid_age', 'aged', 'vintage'), class, NULL) AS age_class,
       if(horsepower BETWEEN 20 AND 800, horsepower, NULL) AS horsepower,
       if(price BETWEEN 100 AND 150000, price, NULL) AS price, age, km
FROM (SELECT *, lower(trim(age_class, ' ')) AS class FROM used_cars)
