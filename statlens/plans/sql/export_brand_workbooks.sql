SELECT car_id, (place // 1048575 + 1)::INT AS book_no, (place % 1048575 + 2)::INT AS row_no, * EXCLUDE (car_id, place)
FROM (SELECT *, row_number() OVER (PARTITION BY brand ORDER BY car_id) - 1 AS place FROM used_cars)
