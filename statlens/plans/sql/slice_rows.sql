WITH numbered AS (
    SELECT row_number() OVER (ORDER BY price DESC NULLS LAST, car_id) AS position, car_id, price, count(*) OVER () AS n
    FROM used_cars
), ends AS (
    SELECT *, arg_min(position, car_id) OVER () AS one, arg_max(position, car_id) OVER () AS other FROM numbered
), tested AS (
    SELECT unnest(['head', 'tail', 'stepped', 'without', 'labels']) AS selection, position, car_id, price,
           unnest([position <= 6, position > n - 6, position % 10 = 2, position NOT BETWEEN 2 AND n - 100,
                   position BETWEEN least(one, other) AND greatest(one, other)]) AS chosen
    FROM ends
)
SELECT * EXCLUDE (chosen) FROM tested WHERE chosen
