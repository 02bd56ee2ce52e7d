SELECT ad_id, crawl_id, crawled_at, min(crawled_at) OVER (PARTITION BY ad_id) AS first_crawled_at,
       brand, horsepower, price_text
FROM raw_cars
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY crawled_at DESC, crawl_id DESC) = 1
