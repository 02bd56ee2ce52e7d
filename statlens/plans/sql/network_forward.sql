WITH inputs AS (
    SELECT shopper_id, (x1 - avg(x1) OVER ()) / coalesce(nullif(stddev_pop(x1) OVER (), 0), 1) AS z1,
           (x2 - avg(x2) OVER ()) / coalesce(nullif(stddev_pop(x2) OVER (), 0), 1) AS z2,
           unnest(['relu', 'leaky_relu', 'sigmoid', 'tanh']) AS activation
    FROM shoppers WHERE isfinite(x1) AND isfinite(x2)
), sums AS (
    SELECT shopper_id, activation, [z1 * sin(2 + 2 * j) + z2 * sin(4 + 2 * j) + 0.1 FOR j IN [1, 2, 3]] AS hidden_in
    FROM inputs
), hidden AS (
    SELECT *, [CASE activation WHEN 'relu' THEN greatest(s, 0) WHEN 'leaky_relu' THEN if(s < 0, 0.01 * s, s)
                               WHEN 'sigmoid' THEN 1 / (1 + exp(-s)) ELSE tanh(s) END FOR s IN hidden_in] AS hidden_out
    FROM sums
), outputs AS (
    SELECT *, [hidden_out[1] * cos(1 + 3 * k) + hidden_out[2] * cos(2 + 3 * k) + hidden_out[3] * cos(3 + 3 * k) + 0.1
               FOR k IN [1, 2]] AS out_linear
    FROM hidden
)
SELECT *, [1 / (1 + exp(-s)) FOR s IN out_linear] AS out_sigmoid,
       [exp(s) / (exp(out_linear[1]) + exp(out_linear[2])) FOR s IN out_linear] AS out_softmax
FROM outputs
