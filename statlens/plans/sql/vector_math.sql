WITH vectors AS (
    SELECT vec_id, [if(isfinite(x), x::DOUBLE, NULL) FOR x IN embedding] AS v, range(1, len(v) + 1) AS places
    FROM embeddings
)
SELECT vec_id, [v[i] * ((i - 1) % 3 + 1) FOR i IN places] AS weighted, [v[i] + v[-i] FOR i IN places] AS mirrored,
       [v[i] - v[i - 1] FOR i IN places[2:]] AS differences,
       list_avg(v) AS mean, list_min(v) AS min, list_max(v) AS max, list_stddev_pop(v) AS sd
FROM vectors
