WITH figures AS (
    SELECT unnest([true, false]) AS skip_missing, count(*) AS n_cells, count(*) - count(x) AS n_missing,
           min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_pop(x) AS sd, quantile_cont(x, 0.03) AS p03,
           quantile_cont(x, 0.25) AS p25, median(x) AS median, quantile_cont(x, 0.75) AS p75
    FROM (SELECT unnest([beer_servings, wine_servings, spirit_servings, cider_servings])::DOUBLE AS x FROM shoppers)
)
SELECT skip_missing, n_cells, n_missing,
       if(skip_missing OR n_missing = 0, COLUMNS(* EXCLUDE (skip_missing, n_cells, n_missing)), NULL)
FROM figures
