WITH cases AS (
    SELECT DISTINCT prediction_id, model_name, scored_at::DATE AS scored_date, truth,
           if(truth IN (0, 1) AND isfinite(prob), least(greatest(prob, 1e-12), 1 - 1e-12), NULL) AS p
    FROM class_predictions
)
SELECT model_name, scored_date, count(*) AS n, count(*) - count(p) AS n_skipped,
       count(*) FILTER (truth = 1 AND p > 0.5) AS tp, count(*) FILTER (truth = 0 AND p > 0.5) AS fp,
       count(*) FILTER (truth = 1 AND p <= 0.5) AS fn, count(*) FILTER (truth = 0 AND p <= 0.5) AS tn,
       (tp + tn) / nullif(count(p), 0) AS accuracy, avg(-ln(if(truth = 1, p, 1 - p))) AS log_loss
FROM cases GROUP BY model_name, scored_date
