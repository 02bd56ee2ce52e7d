WITH moods(mood, position) AS (
    VALUES ('very good', 1), ('good', 2), ('neutral', 3), ('bad', 4), ('very bad', 5)
), used AS (
    SELECT country, mood, annual_spend
    FROM shoppers SEMI JOIN moods USING (mood)
    WHERE country IS NOT NULL AND annual_spend IS NOT NULL
), stacks AS (
    SELECT country, mood, position, coalesce(sum(annual_spend), 0) AS spend
    FROM (SELECT DISTINCT country FROM used) CROSS JOIN moods LEFT JOIN used USING (country, mood)
    GROUP BY ALL
), ranked AS (
    SELECT model_name, truth, prob,
        rank() OVER (PARTITION BY model_name ORDER BY prob) + (count(*) OVER (PARTITION BY model_name, prob) - 1) / 2
            AS midrank
    FROM class_predictions
    WHERE truth IN (0, 1) AND isfinite(prob)
), models AS (
    SELECT model_name, avg((truth = (prob > 0.5)::INTEGER)::INTEGER) AS accuracy,
        (sum(midrank * truth) - sum(truth) * (sum(truth) + 1) / 2) / nullif(sum(truth) * sum(1 - truth), 0) AS area
    FROM ranked
    GROUP BY ALL
)
SELECT 'bar' AS chart, 'mood' AS panel, mood AS level, position, count(country)::DOUBLE AS value, NULL::DOUBLE AS base
FROM moods LEFT JOIN used USING (mood)
GROUP BY mood, position
UNION ALL
SELECT 'stackcolumn', country, mood, position, spend, sum(spend) OVER (PARTITION BY country ORDER BY position) - spend
FROM stacks
UNION ALL
SELECT 'max_bar', 'mood', mood, position, max(annual_spend), NULL
FROM moods LEFT JOIN used USING (mood)
GROUP BY mood, position
UNION ALL
SELECT 'max_bar', 'country', country, row_number() OVER (ORDER BY max(annual_spend), country), max(annual_spend), NULL
FROM used
GROUP BY country
UNION ALL
SELECT 'auc', model_name, unnest(['area', 'accuracy']), unnest([1, 2]), unnest([area, accuracy]), NULL
FROM models
