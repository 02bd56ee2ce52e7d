"""Test helpers for reading tables without Spark and comparing results."""

import contextlib
import math
import uuid
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq

from statlens.session import BROADCAST_BYTES, SMALL_TABLE_ROWS

LARGE_TABLE_SETTINGS = {SMALL_TABLE_ROWS: 0, BROADCAST_BYTES: 0}

_QUADRATURE = np.polynomial.legendre.leggauss(400)


def records(data_dir, table_name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_pandas_table(data_dir, table_name, non_null_columns=()):
    """Read a table into pandas, replace infinities with NaN and drop rows with nulls in ``non_null_columns``."""
    pdf = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()
    float_columns = pdf.select_dtypes("float").columns
    pdf[float_columns] = pdf[float_columns].where(np.isfinite(pdf[float_columns]))
    return pdf.dropna(subset=list(non_null_columns))


def standardised(values):
    """Convert each column to z-scores using the population standard deviation."""
    values = np.asarray(values, dtype=float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def collect_rows(df):
    """Collect a Spark DataFrame as a list of tuples."""
    table = df.toArrow()
    return list(zip(*[values.to_pylist() for values in table.columns]))


def _order(value):
    if isinstance(value, (list, tuple, np.ndarray)):
        return 1, tuple(map(_order, value))
    if value is None or value != value:
        return 0, value is None
    return 1, float(f"{value:.6e}") if isinstance(value, float) else value


def _values_match(actual, expected, rel, absolute):
    if isinstance(expected, (list, tuple, np.ndarray)):
        same_length = actual is not None and len(actual) == len(expected)
        return same_length and all(
            _values_match(a, b, rel, absolute) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=absolute) or (
            actual != actual and expected != expected
        )
    return actual == expected


def assert_rows(actual, expected, rel=1e-8, absolute=1e-8):
    """Assert that the rows match in any order, comparing floats within the given tolerances."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_order
    )
    expected = sorted(map(tuple, expected), key=_order)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, rel, absolute
        ), f"\nfound    {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def t_two_sided_p_value(t, dof):
    """Compute the two-sided p-value of Student's t by integrating its density over the angle atan(t / sqrt(dof))."""
    nodes, weights = _QUADRATURE

    def integrate_tail(angle):
        half_width = (math.pi / 2 - angle) / 2
        return (
            half_width * weights @ np.cos(angle + half_width * (nodes + 1)) ** (dof - 1)
        )

    return integrate_tail(math.atan(abs(t) / math.sqrt(dof))) / integrate_tail(0.0)


def t_critical_value(dof, confidence=0.95):
    """Find the two-sided critical value of Student's t by bisection."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if t_two_sided_p_value(middle, dof) > 1 - confidence
            else (low, middle)
        )
    return low


def physical_plan(df):
    """Return the output of ``explain('formatted')`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextlib.contextmanager
def started_ahead(request, work):
    """Submit ``work(name)`` for each selected test in the module and yield the futures by name.

    Small Spark jobs spend most of their time waiting, so running them concurrently saves time.
    """
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(work, name) for name in dict.fromkeys(selected_names)}
    finally:
        pool.shutdown(cancel_futures=True)


def measure_shuffle_metrics(spark, action):
    """Run an action and return its shuffle write bytes and the highest per-stage mean of shuffle rows read per task."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    max_avg_rows_per_task = max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )
    return sum(stage.shuffleWriteBytes() for stage in stages), max_avg_rows_per_task
