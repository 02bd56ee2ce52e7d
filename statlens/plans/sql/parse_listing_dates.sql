WITH texts AS (
    SELECT crawl_id, crawled_at, trim(listed_text, ' ') AS t,
           list_position(['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September',
                          'Oktober', 'November', 'Dezember'], split_part(t, ' ', 1)) AS month
    FROM raw_cars
)
SELECT crawl_id,
       CASE WHEN t SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
            WHEN t SIMILAR TO '\d\d\.\d\d\.\d{4}, \d\d:\d\d:\d\d' THEN try_strptime(t, '%d.%m.%Y, %H:%M:%S')
            WHEN t SIMILAR TO '\d\d\.\d\d\.\d{4}' THEN try_strptime(t, '%d.%m.%Y')
            WHEN t SIMILAR TO '\pL+ \d\d, \d{4} \d\d:\d\d'
                THEN try_strptime(month || regexp_replace(t, '\pL+', ''), '%m %d, %Y %H:%M') END AS listed_at,
       (epoch_us(crawled_at) - epoch_us(listed_at)) / 1e6 AS online_seconds, online_seconds / 3600 AS online_hours,
       online_seconds / 86400 AS online_days, online_seconds / 604800 AS online_weeks, listed_at::DATE + 2 AS follow_up
FROM texts
