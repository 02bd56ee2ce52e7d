WITH pairs AS (
    SELECT *, isfinite(truth) AND isfinite(estimate) AS usable, if(usable, truth, NULL) AS x,
           if(usable, estimate, NULL) AS y
    FROM price_predictions
), folds AS (
    SELECT workflow_id, config_id, sqrt(avg((x - y) ** 2)) AS error,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y) ** 2, NULL) AS fit
    FROM pairs GROUP BY workflow_id, config_id, fold
)
SELECT workflow_id, config_id, count(error)::INT AS n_folds,
       avg(error) AS rmse, (row_number() OVER (ORDER BY rmse NULLS LAST, workflow_id, config_id))::INT AS rmse_rank,
       avg(fit) AS rsq, (row_number() OVER (ORDER BY round(rsq, 12) DESC NULLS LAST, workflow_id,
           config_id))::INT AS rsq_rank
FROM folds GROUP BY workflow_id, config_id
