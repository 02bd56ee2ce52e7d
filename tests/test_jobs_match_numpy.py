"""Test core jobs against pandas and NumPy reference implementations that share no code or SQL with them."""

import re
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import regex

from statlens.operators.profile import profile_columns, profile_numeric
from statlens.plans import (
    charts,
    distributions,
    price_models,
    profiles,
    sequences,
    streams,
)
from tests.support import assert_rows, read_pandas_table, records, collect_rows


def groups(pdf, by):
    """Yield (key, rows) for each group, with missing key values replaced by ``None``."""
    for key, rows in pdf.groupby(by, dropna=False):
        yield tuple(None if pd.isna(part) else part for part in key), rows


def nan_to_none(*values):
    return [None if pd.isna(value) else value for value in values]


def test_flight_delay_summary(spark, sample_dir):
    def compute_stats(delays):
        q1, median, q3 = delays.dropna().quantile([0.25, 0.5, 0.75])
        z_scores = (delays - delays.mean()) / delays.std(ddof=0)
        basic_stats = (
            len(delays),
            delays.count(),
            delays.mode().min(),
            delays.mean(),
            median,
            delays.std(),
        )
        return nan_to_none(
            *basic_stats,
            q1,
            q3,
            q1 - 1.5 * (q3 - q1),
            (z_scores**3).mean(),
            (z_scores**4).mean(),
        )

    flights = read_pandas_table(sample_dir, "flights")
    expected = [("all", None, *compute_stats(flights.dep_delay))]
    expected += [
        ("carrier", *key, *compute_stats(rows.dep_delay))
        for key, rows in groups(flights, ["carrier"])
    ]
    columns = "scope carrier n n_valid mode mean median sd q1 q3 fence_low skewness kurtosis".split()
    assert_rows(
        profiles.flight_delay_summary(spark, sample_dir).select(columns), expected
    )


def test_profile_all_columns(spark, sample_dir):
    cars = pd.DataFrame(records(sample_dir, "used_cars"), dtype=object).drop(
        columns="car_id"
    )
    expected = []
    for name, column in cars.items():
        values = column.dropna()
        mode, stats = min(values.mode()), [None] * 4
        if type(mode) is int:
            stats = [
                values.mean(),
                values.astype(float).std(),
                *np.quantile(values.astype(float), [0.25, 0.75]),
            ]
        mode_text = str(mode).lower() if type(mode) is bool else str(mode)
        expected.append(
            (name, len(column) - len(values), values.nunique(), mode_text, *stats)
        )
    columns = "column_name n_missing n_distinct mode mean sd_sample q1 q3".split()
    assert_rows(
        profiles.profile_all_columns(spark, sample_dir).select(columns), expected
    )


def test_large_ids_are_counted_without_precision_loss(spark):
    first_id = 1_500_000_000_000_000_001
    ids_df = spark.range(first_id, first_id + 100).union(
        spark.range(first_id + 7, first_id + 8)
    )
    assert_rows(
        profile_columns(ids_df).select("n_distinct", "mode"), [(100, str(first_id + 7))]
    )
    by_parity_df = profile_numeric(
        ids_df.selectExpr("id", "id % 2 AS odd"), "id", "odd", overall=True
    )
    assert_rows(
        by_parity_df.select("odd", "mode"),
        [(None, first_id + 7), (0, first_id + 7), (1, first_id)],
    )


def test_box_plot_stats_by_group(spark, sample_dir):
    def compute_box_stats(values):
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inliers = values[values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        return median, q1, q3, inliers.min(), inliers.max()

    flights = read_pandas_table(sample_dir, "flights", ["arr_delay"])
    boxes = sorted(
        (delays.median(), dest, compute_box_stats(delays))
        for dest, delays in flights.groupby("dest").arr_delay
    )
    expected = [(0, None, *compute_box_stats(flights.arr_delay))] + [
        (position, dest, *stats) for position, (_, dest, stats) in enumerate(boxes, 1)
    ]
    columns = "position dest median q1 q3 whisker_low whisker_high".split()
    assert_rows(distributions.box_by_group(spark, sample_dir).select(columns), expected)


def test_stream_delay_profile(spark, sample_dir):
    flights = read_pandas_table(sample_dir, "flights")
    expected = [
        (
            *key,
            len(rows),
            *nan_to_none(
                rows.dep_delay.mean(), rows.dep_delay.max(), rows.dep_delay.std()
            ),
        )
        for key, rows in groups(
            flights.assign(day=flights.sched_dep.dt.date), ["carrier", "day"]
        )
    ]
    actual = streams.stream_delay_profile(spark, sample_dir)
    assert_rows(
        actual.select("carrier", "dep_date", "n", "mean", "max", "sd"), expected
    )


def test_stream_model_monitor(spark, sample_dir):
    predictions = read_pandas_table(sample_dir, "class_predictions").drop_duplicates(
        "prediction_id"
    )
    expected = []
    for key, rows in groups(
        predictions.assign(day=predictions.scored_at.dt.date), ["model_name", "day"]
    ):
        valid_rows = rows[rows.truth.isin([0, 1]) & rows.prob.notna()]
        predicted_positive = valid_rows.prob > 0.5
        counts = (
            len(rows),
            len(rows) - len(valid_rows),
            (predicted_positive & (valid_rows.truth == 1)).sum(),
        )
        expected.append(
            (
                *key,
                *counts,
                *nan_to_none((predicted_positive == valid_rows.truth).mean()),
            )
        )
    actual = streams.stream_model_monitor(spark, sample_dir)
    assert_rows(
        actual.select("model_name", "scored_date", "n", "n_skipped", "tp", "accuracy"),
        expected,
    )


def test_stream_hashtag_counts(spark, sample_dir):
    posts = read_pandas_table(sample_dir, "posts", ["body"]).drop_duplicates("post_id")
    tags = posts.assign(
        day=posts.posted_at.dt.date,
        tag=posts.body.map(regex.compile(r"#[\p{L}\p{Nd}]+").findall),
    )
    counts = tags.explode("tag").groupby(["day", "tag"]).size()
    assert_rows(
        streams.stream_hashtag_counts(spark, sample_dir),
        [(*key, n) for key, n in counts.items()],
    )


def test_pair_plot_by_hue(spark, data_dir):
    shoppers = read_pandas_table(data_dir, "shoppers", ["tier"])
    variables = ["income", "annual_spend", "x1"]
    actual = charts.pair_plot_by_hue(spark, data_dir).toPandas().sort_values("i")
    kde_curves = dict(
        list(actual[actual.var_a == actual.var_b].groupby(["var_a", "tier"]))
    )
    for name in variables:
        for tier, values in shoppers[name].dropna().groupby(shoppers.tier):
            if values.nunique() > 1:
                curve = kde_curves.pop((name, tier))
                bandwidth = values.std() * len(values) ** -0.2
                x = np.linspace(
                    values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
                )
                kernels = np.exp(
                    -0.5 * ((x[:, None] - values.to_numpy()) / bandwidth) ** 2
                )
                density = kernels.sum(axis=1) / (
                    bandwidth * np.sqrt(2 * np.pi) * shoppers[name].count()
                )
                assert np.allclose(curve.x, x) and (curve.n == len(values)).all()
                assert np.abs(curve.value - density).max() < 0.001 * density.max()
    assert not kde_curves

    expected = []
    for pair in map(list, combinations(variables, 2)):
        rows = shoppers[pair].dropna()
        bins = (
            np.floor(20 * (rows - rows.min()) / (rows.max() - rows.min()))
            .clip(upper=19)
            .assign(tier=shoppers.tier)
        )
        bin_counts = bins.astype(int).value_counts()
        expected += [
            (*pair, tier, i, j, (bins.tier == tier).sum(), float(n))
            for (i, j, tier), n in bin_counts.items()
        ]
    assert_rows(
        list(
            actual[actual.var_a != actual.var_b]
            .drop(columns="x")
            .itertuples(index=False)
        ),
        expected,
    )


def test_saved_model_reproduces_appraisals_without_training_data(
    spark, data_dir, tmp_path
):
    cars = read_pandas_table(data_dir, "used_cars", ["price"])
    features = cars[price_models.NUMERIC_FEATURES]
    design_matrix = np.column_stack(
        [np.ones(len(cars)), features.fillna(features.mean())]
    )
    intercept, *weights = np.linalg.lstsq(design_matrix, cars.price)[0]
    expected = []
    for ad in (
        read_pandas_table(data_dir, "raw_cars")
        .sort_values(["crawled_at", "crawl_id"])
        .groupby("ad_id")
        .tail(1)
        .itertuples()
    ):
        odometer_match = re.fullmatch(
            r"([0-9]{1,9})(km)?", re.sub("[, ]", "", ad.odometer_text or "")
        )
        price_match = re.fullmatch(
            r"[0-9]+(\.[0-9]+)?",
            (ad.price_text or "").strip(" ").removeprefix("$").replace(",", ""),
        )
        ad_features = [
            ad.horsepower if ad.horsepower > 0 else np.nan,
            (
                ad.crawled_at.year - ad.reg_year
                if 1900 <= ad.reg_year <= ad.crawled_at.year
                else np.nan
            ),
            int(odometer_match[1]) / 1000 if odometer_match else np.nan,
        ]
        estimate = (
            intercept
            + np.where(np.isnan(ad_features), features.mean(), ad_features) @ weights
        )
        expected.append(
            (
                ad.ad_id,
                ad.crawl_id,
                np.isnan(ad_features).sum(),
                estimate,
                price_match and float(price_match[0]) * 0.89,
            )
        )
    assert_rows(
        price_models.appraise_car_adverts(spark, data_dir, str(tmp_path / "first")),
        expected,
        rel=1e-6,
    )

    (tmp_path / "adverts only").mkdir()
    (tmp_path / "adverts only" / "raw_cars.parquet").symlink_to(
        f"{data_dir}/raw_cars.parquet"
    )
    rescored_df = price_models.appraise_car_adverts(
        spark, str(tmp_path / "adverts only"), model_dir=str(tmp_path / "first")
    )
    assert_rows(rescored_df, expected, rel=1e-6)


@pytest.mark.usefixtures("as_if_large")
def test_history_chunks_concatenate_to_full_shopper_history(spark, awkward_dir):
    posts = read_pandas_table(
        awkward_dir, "posts", ["shopper_id", "body"]
    ).drop_duplicates("post_id")
    expected = (
        posts.sort_values(["posted_at", "post_id"])
        .groupby("shopper_id")
        .body.agg(" | ".join)
    )
    chunks = pd.DataFrame(
        sorted(collect_rows(sequences.shopper_history_pieces(spark, awkward_dir)))
    )
    assert chunks.groupby(0)[3].agg(" | ".join).to_dict() == expected.to_dict() and len(
        chunks
    ) > len(expected)
