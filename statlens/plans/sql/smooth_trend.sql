WITH offers AS (
    SELECT gearbox, age::DOUBLE AS x, price::DOUBLE AS y FROM used_cars
    WHERE gearbox IS NOT NULL AND age IS NOT NULL AND price IS NOT NULL
), grid AS (
    SELECT gearbox, point_no, n, lo + point_no * (hi - lo) / 79 AS age
    FROM (SELECT gearbox, count(*) AS n, min(x) AS lo, max(x) AS hi, unnest(range(80))::INT AS point_no
          FROM offers GROUP BY gearbox)
), radii AS (
    SELECT gearbox, point_no, age, list_sort(list(abs(x - age)))[ceil(0.75 * n)::BIGINT] AS h
    FROM grid JOIN offers USING (gearbox) GROUP BY gearbox, point_no, age, n
), weighted AS (
    SELECT gearbox, point_no, age, x, y, if(abs(x - age) < h, (1 - (abs(x - age) / h) ** 3) ** 3, 0) AS w,
           sum(w) OVER near AS mass, sum(w * x) OVER near / mass AS mean_x, sum(w * y) OVER near / mass AS mean_y
    FROM radii JOIN offers USING (gearbox) WINDOW near AS (PARTITION BY gearbox, point_no)
), lines AS (
    SELECT *, sum(w * (x - mean_x) ** 2) OVER near AS sxx, sum(w * (x - mean_x) * y) OVER near / sxx AS slope,
           w / mass + w * (x - mean_x) * (age - mean_x) / sxx AS coefficient
    FROM weighted WINDOW near AS (PARTITION BY gearbox, point_no)
)
SELECT gearbox, point_no, age,
       if(count(DISTINCT x) FILTER (w > 0) > 1, sum(coefficient * y), NULL) AS fitted,
       if(fitted IS NULL, NULL, sqrt(sum(coefficient ** 2)
           * sum(w * (y - mean_y - slope * (x - mean_x)) ** 2) / sum(w)))
           AS std_error
FROM lines GROUP BY gearbox, point_no, age
