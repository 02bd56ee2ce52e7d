WITH pairs AS (
    SELECT *, isfinite(truth) AND isfinite(estimate) AS usable, if(usable, truth, NULL) AS x,
           if(usable, estimate, NULL) AS y
    FROM price_predictions
)
SELECT workflow_id, config_id, unnest(['rmse', 'rsq']) AS metric,
       unnest([sqrt(avg((x - y) ** 2)), if(min(x) < max(x) AND min(y) < max(y), corr(x, y) ** 2, NULL)]) AS value,
       count(x) AS n
FROM pairs GROUP BY workflow_id, config_id
