WITH cases AS (
    SELECT model_name, 'binary' AS task, [1, 0] AS classes, truth AS actual, predicted AS called
    FROM class_predictions WHERE truth IN (0, 1) AND predicted IN (0, 1)
    UNION ALL
    SELECT model_name, 'multiclass', [0, 1, 2, 3], true_class, list_position(class_probs, list_max(class_probs)) - 1
    FROM class_predictions
    WHERE true_class BETWEEN 0 AND 3 AND len(class_probs) = 4 AND len([p FOR p IN class_probs IF isfinite(p)]) = 4
), cells AS (
    SELECT *, unnest(classes) AS predicted_class FROM (SELECT *, unnest(classes) AS actual_class FROM cases)
)
SELECT model_name, task, actual_class, predicted_class, list_position(classes, actual_class) AS row_no,
       list_position(classes, predicted_class) AS col_no,
       count(*) FILTER (actual = actual_class AND called = predicted_class) AS n
FROM cells GROUP BY ALL
