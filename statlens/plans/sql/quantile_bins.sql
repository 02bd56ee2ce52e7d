WITH stats AS (
    SELECT min(price)::DOUBLE AS lo, max(price)::DOUBLE AS hi, list_sort(list(DISTINCT price::DOUBLE)) AS prices,
           [round(q, 6) FOR q IN quantile_cont(price, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])] AS deciles
    FROM used_cars WHERE price IS NOT NULL
), edges AS (
    SELECT len(prices) <= 10 AS few, list_sort(list_distinct([lo, hi] || deciles)) AS cuts,
           if(few, prices, cuts[:-2]) AS lows, if(few, prices, cuts[2:]) AS highs
    FROM stats
), bins AS (
    SELECT few, generate_subscripts(lows, 1)::INT AS bin, unnest(lows) AS bin_low, unnest(highs) AS bin_high FROM edges
)
SELECT bin, bin_low, bin_high, count(price) FILTER (price > bin_low OR few OR bin = 1) AS n
FROM bins LEFT JOIN used_cars ON price BETWEEN bin_low AND bin_high
GROUP BY bin, bin_low, bin_high
