WITH cases AS (
    SELECT model_name, truth, prob,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM class_predictions WHERE truth IN (0, 1) AND isfinite(prob)
    WINDOW by_score AS (PARTITION BY model_name ORDER BY prob)
)
SELECT model_name, count(*) AS n,
       count(*) FILTER (truth = 1 AND prob > 0.5) AS tp, count(*) FILTER (truth = 0 AND prob > 0.5) AS fp,
       count(*) FILTER (truth = 1 AND prob <= 0.5) AS fn, count(*) FILTER (truth = 0 AND prob <= 0.5) AS tn,
       (tp + tn) / n AS accuracy, avg((truth = (prob >= 0.5)::INT)::INT) AS accuracy_inclusive,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       (tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc,
       (sum(mid_rank * truth) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc
FROM cases GROUP BY model_name
