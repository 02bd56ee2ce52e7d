"""Tests that seeded random samples follow their distributions and do not depend on partitioning."""

from statistics import NormalDist

import numpy as np
import pytest
from statlens.plans import fields, sequences
from tests.support import read_pandas_table


def test_random_columns_follow_their_distributions(spark, larger_sample_dir):
    samples = fields.random_columns(spark, larger_sample_dir).toPandas()
    normal = NormalDist(3, 1)
    tolerance = 2 / len(samples) ** 0.5
    for cdf_values in (
        samples.uniform_draw,
        samples.normal_draw.map(normal.cdf),
        np.log(samples.lognormal_draw).map(normal.cdf),
    ):
        assert (
            np.abs(np.sort(cdf_values) - np.linspace(0, 1, len(samples))).max()
            < tolerance
        )
    assert np.bincount(samples.integer_draw) / len(samples) == pytest.approx(
        [0.1] * 10, abs=tolerance / 2
    )
    probabilities = {1: 0.15, 2: 0.2, 3: 0.2, 4: 0.15, 5: 0.1, 10: 0.1, 12: 0.1}
    assert samples.choice_draw.value_counts(normalize=True).to_dict() == pytest.approx(
        probabilities, abs=tolerance
    )
    assert (
        np.abs(samples.filter(like="_draw").rank().corr() - np.eye(5)).max().max()
        < 2 * tolerance
    )
    assert np.allclose(samples.normal_density, samples.normal_draw.map(normal.pdf))
    assert np.allclose(
        samples.lognormal_density,
        np.log(samples.lognormal_draw).map(normal.pdf) / samples.lognormal_draw,
    )


def test_shuffle_and_sampling_with_and_without_replacement(spark, data_dir):
    cars = read_pandas_table(data_dir, "used_cars").set_index("car_id")
    samples_by_kind = dict(
        list(
            sequences.sample_rows(spark, data_dir, draws=300)
            .toPandas()
            .groupby("draw_kind")
        )
    )
    assert sorted(samples_by_kind["shuffle"].car_id) == sorted(cars.index)
    assert (
        samples_by_kind["with"].car_id.nunique()
        < len(samples_by_kind["with"])
        == samples_by_kind["without"].car_id.nunique()
        == 300
    )
    for sample in samples_by_kind.values():
        assert sorted(sample.draw_no) == list(range(1, len(sample) + 1))
        assert np.allclose(sample.price, cars.price[sample.car_id], equal_nan=True)
        assert (
            abs((sample.car_id <= len(cars) / 2).mean() - 0.5) < 0.1
            and abs(sample.draw_no.corr(sample.car_id)) < 0.2
        )


def test_stratified_split_and_folds_preserve_class_proportions(spark, data_dir):
    assignments = sequences.stratified_split_folds(spark, data_dir).toPandas()
    assert sorted(assignments.shopper_id) == sorted(
        read_pandas_table(data_dir, "shoppers", ["tier"]).shopper_id
    )
    assert (assignments.fold.isna() == (assignments.split == "test")).all()
    for _, group in [(None, assignments), *assignments.groupby("tier")]:
        fold_sizes = group.fold.value_counts()
        assert abs((group.split == "test").sum() - len(group) / 4) < 1
        assert sorted(fold_sizes.index) == [1, 2, 3, 4, 5] and np.ptp(fold_sizes) <= 1
    assert (
        abs(
            (
                assignments.nsmallest(len(assignments) // 2, "shopper_id").split
                == "test"
            ).mean()
            - 0.25
        )
        < 0.1
    )
