SELECT order_id, t::DATE AS order_date, year(t)::INT AS year, quarter(t)::INT AS quarter, month(t)::INT AS month,
       day(t)::INT AS day, hour(t)::INT AS hour, minute(t)::INT AS minute, second(t)::INT AS second,
       ((dayofyear(t) - 1) // 7 + 1)::INT AS week, dayofweek(t)::INT AS weekday, hour(t) >= 12 AS is_pm,
       (t::DATE - DATE '1970-01-01')::INT AS epoch_days, floor(epoch(t))::BIGINT AS epoch_seconds,
       ['Sonntag', 'Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag',
           'Samstag'][dayofweek(t) + 1] AS weekday_name,
       ['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September', 'Oktober', 'November',
        'Dezember'][month(t)] AS month_name,
       strftime(t, '%d.%m.%Y, %H:%M:%S') AS stamp_text,
       (make_date(year(t), 12, 24) - t::DATE)::INT AS days_to_christmas_eve
FROM (SELECT order_id, ordered_at AS t FROM shop_orders)
