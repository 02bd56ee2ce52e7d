SELECT car_id,
       coalesce(c.horsepower, (SELECT round_even(avg(horsepower), 0) FROM used_cars))::INT AS horsepower,
       coalesce(c.price, (SELECT median(price) FROM used_cars)) AS price,
       coalesce(c.gearbox, (SELECT mode(gearbox ORDER BY gearbox) FROM used_cars)) AS gearbox,
       (c.horsepower IS NULL)::INT + (c.price IS NULL)::INT + (c.gearbox IS NULL)::INT AS n_missing,
       (brand || model_name || body_type || c.gearbox || fuel || accident || c.horsepower || c.price || age
           || age_class || km) IS NOT NULL AS is_complete
FROM used_cars c
