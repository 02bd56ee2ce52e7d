"""Test correlation and trend line jobs against NumPy and brute-force pair counting."""

import math
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest

from statlens.operators.correlation import pearson_test, target_correlations
from statlens.operators.rank_correlation import (
    approximate_kendall,
    kendall_test,
    spearman_test,
)
from statlens.plans import associations
from statlens.sources.tables import AGE_CLASSES
from tests.support import (
    assert_rows,
    read_pandas_table,
    t_critical_value,
    t_two_sided_p_value,
)


def correlation_t_test(r, n):
    t = r * math.sqrt((n - 2) / (1 - r * r))
    return t, t_two_sided_p_value(t, n - 2)


def reference_kendall_tau(x, y):
    """Compute Kendall's tau-b and its z-score from all row pairs, using the standard tie-corrected variance."""
    x, y, n = np.asarray(x), np.asarray(y), len(x)
    dx = np.sign(x[:, None] - x)
    dy = np.sign(y[:, None] - y)
    t, u = (np.unique(values, return_counts=True)[1].astype(float) for values in (x, y))
    variance = (
        (
            n * (n - 1) * (2 * n + 5)
            - (t * (t - 1) * (2 * t + 5)).sum()
            - (u * (u - 1) * (2 * u + 5)).sum()
        )
        / 18
        + (t * (t - 1)).sum() * (u * (u - 1)).sum() / (2 * n * (n - 1))
        + (t * (t - 1) * (t - 2)).sum()
        * (u * (u - 1) * (u - 2)).sum()
        / (9 * n * (n - 1) * (n - 2))
    )
    return (dx * dy).sum() / math.sqrt((dx * dx).sum() * (dy * dy).sum()), (
        dx * dy
    ).sum() / 2 / math.sqrt(variance)


def load_encoded_cars(data_dir):
    cars = read_pandas_table(data_dir, "used_cars")
    return cars.assign(
        age_class=cars.age_class.map(
            {level: code for code, level in enumerate(AGE_CLASSES)}
        )
    )


def test_pearson_per_brand(spark, data_dir):
    rows_by_brand = {
        row["brand"]: row
        for row in associations.pearson_test(spark, data_dir).collect()
    }
    for brand, cars in read_pandas_table(
        data_dir, "used_cars", ["horsepower", "price"]
    ).groupby("brand", dropna=False):
        row, n = rows_by_brand.pop(brand if isinstance(brand, str) else None), len(cars)
        assert row["n"] == n
        if min(cars.horsepower.nunique(), cars.price.nunique()) == 1:
            assert set(row[2:]) == {None}
        elif n > 3:
            r = cars.horsepower.corr(cars.price)
            ci_bounds = [
                math.tanh(math.atanh(r) + sign * 1.959963985 / math.sqrt(n - 3))
                for sign in (-1, 1)
            ]
            assert row[2:7] == pytest.approx((r, *correlation_t_test(r, n), *ci_bounds))
            assert (
                row["effect"]
                == [
                    "none",
                    "weak",
                    "medium",
                    "strong",
                ][np.searchsorted([0.1, 0.3, 0.5], abs(r), "right")]
            )
    assert not rows_by_brand


def test_pearson_with_perfect_correlation_and_small_groups(spark):
    rows = [("line", x, -3 * x) for x in range(5)] + [
        ("two", 1, 1),
        ("two", 2, 5),
        ("one", 1, 1),
    ]
    assert_rows(
        pearson_test(
            spark.createDataFrame(rows, "x string, a int, b int"), "a", "b", "x"
        ),
        [
            ("line", 5, -1.0, None, 0.0, None, None, "strong"),
            ("two", 2, 1.0, *[None] * 4, "strong"),
            ("one", 1, *[None] * 6),
        ],
    )


def test_target_correlations(spark, data_dir):
    cars = read_pandas_table(data_dir, "used_cars")[
        ["price", "horsepower", "age", "km"]
    ].dropna()
    matrix, expected = cars.corr(), []
    for (i, a), (j, b) in combinations(
        enumerate(matrix.price.sort_values(ascending=False).index, start=1), 2
    ):
        p_value = correlation_t_test(matrix[a][b], len(cars))[1]
        stars = "*" * sum(p_value < alpha for alpha in (0.05, 0.01, 0.001))
        expected.append((b, a, j, i, len(cars), matrix[a][b], p_value, stars))
    assert_rows(associations.target_correlations(spark, data_dir), expected)


def test_correlation_matrix_requires_at_least_two_columns(spark):
    with pytest.raises(ValueError, match="at least two"):
        target_correlations(spark.range(3), ["id"])


def test_clustered_correlations(spark, data_dir):
    measures = read_pandas_table(data_dir, "flights")[
        associations.FLIGHT_MEASURES
    ].dropna()
    matrix = measures.loc[:, measures.nunique() > 1].corr()
    leading_eigenvector = np.linalg.svd(matrix)[0][:, 0]
    order = matrix.index[
        np.argsort(-leading_eigenvector * np.sign(max(leading_eigenvector, key=abs)))
    ]
    expected = [
        (b, a, j, i, round(matrix[a][b], 2))
        for (i, a), (j, b) in combinations(enumerate(order, start=1), 2)
    ]
    assert_rows(associations.correlation_clustered(spark, data_dir), expected)


def test_spearman(spark, data_dir):
    expected = []
    for pair in [
        ("horsepower", "age_class"),
        ("price", "age_class"),
        ("age", "age_class"),
        ("horsepower", "price"),
    ]:
        ranks = load_encoded_cars(data_dir)[list(pair)].dropna().rank()
        rho = ranks.corr().iloc[0, 1]
        expected.append((*pair, len(ranks), rho, *correlation_t_test(rho, len(ranks))))
    assert_rows(associations.spearman_test(spark, data_dir), expected)


def test_kendall(spark, data_dir):
    expected = []
    for column in ("horsepower", "price", "age"):
        cars = load_encoded_cars(data_dir).dropna(subset=[column, "age_class"])
        tau, z = reference_kendall_tau(cars[column], cars.age_class)
        p_less = NormalDist().cdf(z)
        expected.append(
            (column, len(cars), tau, z, 2 * min(p_less, 1 - p_less), 1 - p_less, p_less)
        )
    assert_rows(associations.kendall_test(spark, data_dir), expected)


def test_exact_kendall_of_income_and_spend(spark, data_dir):
    shoppers = read_pandas_table(data_dir, "shoppers", ["income", "annual_spend"])
    result_df = associations.income_spend_kendall(spark, data_dir).select(
        "n", "tau_b", "z"
    )
    assert_rows(
        result_df,
        [
            (
                len(shoppers),
                *reference_kendall_tau(shoppers.income, shoppers.annual_spend),
            )
        ],
    )


def test_kendall_is_exact_for_two_continuous_columns(spark):
    x, noise = np.random.default_rng(1).normal(size=(2, 700)).round(3)
    df = spark.createDataFrame(
        list(zip(x.tolist(), (noise - x).tolist())), "x double, y double"
    )
    assert kendall_test(df, [("x", "y")]).first()[3:5] == pytest.approx(
        reference_kendall_tau(x, noise - x), rel=1e-12
    )


def test_rank_correlations_with_tied_constant_and_all_null_columns(spark):
    rows = [(x, y, 7, None) for x, y in zip([1, 2, 2, 3, 4, 5], [1, 1, 2, 3, 3, 2])]
    df = spark.createDataFrame(rows, "x int, y int, flat int, gone int")
    pairs = [("x", "y"), ("x", "flat"), ("x", "gone")]
    for correlation_fn, statistic_column, expected in (
        (spearman_test, "rho", 0.666973),
        (kendall_test, "tau_b", 0.540062),
        (approximate_kendall, "tau_b", 0.540062),
    ):
        assert_rows(
            correlation_fn(df, pairs).select("var_b", "n", statistic_column),
            [("y", 6, expected), ("flat", 6, None), ("gone", 0, None)],
            rel=1e-6,
        )


def test_approximate_kendall(spark, data_dir):
    expected = []
    for a, b in [("income", "annual_spend"), ("x1", "x2")]:
        shoppers = read_pandas_table(data_dir, "shoppers", [a, b])
        expected.append(
            (a, b, len(shoppers), reference_kendall_tau(shoppers[a], shoppers[b])[0])
        )
    assert_rows(
        associations.approx_kendall_continuous(spark, data_dir),
        expected,
        absolute=0.005,
    )


def test_approximate_kendall_when_one_value_dominates(spark):
    x, noise = np.random.default_rng(2).normal(size=(2, 3000))
    y = np.where(np.abs(x + noise) < 2, 0.0, x + noise)
    df = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double")
    assert approximate_kendall(df, [("x", "y")]).first()["tau_b"] == pytest.approx(
        reference_kendall_tau(x, y)[0], abs=0.003
    )


def test_linear_trend(spark, data_dir):
    cars = read_pandas_table(data_dir, "used_cars", ["km", "price"])
    expected = []
    for fuel, group in [(None, cars), *cars.groupby("fuel")]:
        n, (slope, intercept) = len(group), np.polyfit(group.km, group.price, 1)
        margin_scale = t_critical_value(n - 2) * math.sqrt(
            ((group.price - intercept - slope * group.km) ** 2).sum() / (n - 2)
        )
        for grid_index, km in enumerate(
            np.linspace(group.km.min(), group.km.max(), 100)
        ):
            fitted = intercept + slope * km
            margin = margin_scale * math.sqrt(
                1 / n + (km - group.km.mean()) ** 2 / group.km.var(ddof=0) / n
            )
            expected.append(
                (
                    fuel,
                    grid_index,
                    n,
                    slope,
                    intercept,
                    km,
                    fitted,
                    fitted - margin,
                    fitted + margin,
                )
            )
    assert_rows(associations.linear_trend(spark, data_dir), expected, rel=1e-7)
