WITH cells AS (
    SELECT unnest(['carrier', 'dest', 'tailnum']) AS column_name, unnest([carrier, dest, tailnum]) AS level FROM flights
), totals AS (
    SELECT column_name, count(*) AS n, count(level) AS n_valid, n - n_valid AS n_missing,
           count(DISTINCT level) AS n_distinct
    FROM cells GROUP BY column_name
), counts AS (
    SELECT column_name, level, count(*) AS n_level FROM cells WHERE level IS NOT NULL GROUP BY ALL
)
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY n_level DESC, level))::INT AS position,
       level, n_level, round_even(10000 * n_level / n_valid, 0) / 100 AS percent, n, n_valid, n_missing, n_distinct
FROM counts JOIN totals USING (column_name)
QUALIFY position <= 3
