WITH contests AS (
    SELECT model_name, true_class, list_position(class_probs, list_max(class_probs)) - 1 AS called,
           unnest([0, 1, 2, 3]) AS class_no, unnest(class_probs) AS score
    FROM class_predictions
    WHERE true_class BETWEEN 0 AND 3 AND len(class_probs) = 4 AND len([p FOR p IN class_probs IF isfinite(p)]) = 4
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM contests WINDOW by_score AS (PARTITION BY model_name, class_no ORDER BY score)
)
SELECT model_name, class_no, count(*) FILTER (true_class = class_no) AS n,
       (sum(mid_rank) FILTER (true_class = class_no) - n * (n + 1) / 2) / nullif(n * (count(*) - n), 0) AS auc,
       2 * count(*) FILTER (true_class = class_no AND called = class_no)
           / nullif(n + count(*) FILTER (called = class_no), 0) AS f1,
       avg(auc) OVER (PARTITION BY model_name) AS macro_auc, avg(f1) OVER (PARTITION BY model_name) AS macro_f1,
       avg((called = true_class)::INT) AS accuracy
FROM ranked GROUP BY model_name, class_no
