WITH coded AS (
    SELECT *, list_position(['no opinion', 'very good', 'good', 'neutral', 'bad', 'very bad'], mood) AS mood_code,
           (SELECT list_sort(list_distinct(list(tier))) FROM shoppers) AS tiers
    FROM shoppers
)
SELECT shopper_id, mood_code, coalesce(mood_code, 7) AS mood_code_na,
       if(mood_code IS NULL, NULL, dense_rank() OVER (ORDER BY mood_code NULLS LAST))::INT AS mood_code_used,
       if(country IS NULL, NULL, dense_rank() OVER (ORDER BY country NULLS LAST))::INT AS country_code,
       if(tier IS NULL, NULL, [(level = tier)::INT FOR level IN tiers]) AS tier_one_hot
FROM coded
