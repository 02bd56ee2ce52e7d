WITH moods AS (
    SELECT unnest(['no opinion', 'very good', 'good', 'neutral', 'bad', 'very bad']) AS level, unnest(range(6)) AS place
), counts AS (
    SELECT 'mood' AS column_name, place, level, count(mood) AS n
    FROM moods LEFT JOIN shoppers ON mood = level GROUP BY ALL
    UNION ALL
    SELECT 'mood', NULL, NULL, count(*) FROM shoppers ANTI JOIN moods ON mood = level
    UNION ALL
    SELECT 'income', income, income::VARCHAR, count(*) FROM shoppers GROUP BY ALL
)
SELECT column_name, row_number() OVER down AS position, level, n, (sum(n) OVER down)::BIGINT AS cum_n,
       100 * n / (SELECT nullif(count(*), 0) FROM shoppers) AS percent,
       100 * cum_n / (SELECT nullif(count(*), 0) FROM shoppers) AS cum_percent
FROM counts WINDOW down AS (PARTITION BY column_name ORDER BY place NULLS LAST)
