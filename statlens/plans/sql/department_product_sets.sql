SELECT product, count(DISTINCT department)::INT AS n_departments, n_departments = 3 AS in_all,
       n_departments >= 2 AS in_at_least_two, bool_and(department = 'bakery') AS only_bakery
FROM (SELECT unnest(basket, recursive := true) FROM shop_orders)
WHERE product IS NOT NULL AND department IN ('bakery', 'dairy', 'grocery')
GROUP BY product
