WITH points AS (
    SELECT model_name, row_number() OVER down AS point_no, prob AS threshold,
           (sum(sum(truth)) OVER down)::BIGINT AS tp, (sum(sum(1 - truth)) OVER down)::BIGINT AS fp,
           tp / nullif(sum(sum(truth)) OVER model, 0) AS tpr, fp / nullif(sum(sum(1 - truth)) OVER model, 0) AS fpr
    FROM class_predictions WHERE truth IN (0, 1) AND isfinite(prob) GROUP BY model_name, prob
    WINDOW model AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY prob DESC)
    QUALIFY tpr + fpr IS NOT NULL
)
SELECT * FROM points
UNION ALL
SELECT DISTINCT model_name, 0, NULL, 0, 0, 0, 0 FROM points
