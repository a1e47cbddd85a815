"""Tests that approximate quartiles stay within the rank error bound and exact quartiles match a full sort."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import exp, randn

from tests.support import (
    assert_same_rows,
    read_pandas,
    get_test_data_dir,
    collect_tuples,
)
from tillcast.operators.quantiles import (
    QUARTILES,
    RANK_ERROR,
    approx_quartiles,
    column_quartiles,
    exact_quartiles,
)
from tillcast.plans.distributions import (
    category_quartiles_approx,
    revenue_quartiles_approx,
)
from tillcast.schema import DIMENSIONS
from tillcast.sources.tables import create_local_dataframe

_RNG = np.random.default_rng(7)
EDGE_CASE_GROUPS = {
    "single": [4.5],
    "pair": [1.0, 2.0],
    "equal": [0.1] * 9,
    "zeros": [0.0, -0.0, 0.0, -0.0, 1.0],
    "one band": (3e9 + _RNG.permutation(70)).tolist(),
    "band edges": (1 + np.arange(64) / 1024).tolist(),
    "tiny": (5e-324 * np.arange(-20, 900, 13)).tolist(),
    "huge": [-1.7e308, -1e300, 1e291, 1e295, 1e300, 1.2e308, 1.7e308],
    "mostly tied": [5.0] * 60 + _RNG.normal(5, 0.01, 50).tolist(),
    "signed": _RNG.normal(0, 1e6, 101).tolist(),
}


def assert_within_rank_error(row, values):
    values = np.sort(values)
    assert row["value_count"] == len(values)
    tolerance = RANK_ERROR * len(values) + 1
    for name, probability in QUARTILES.items():
        min_rank = values.searchsorted(row[name], "left") + 1
        max_rank = values.searchsorted(row[name], "right")
        assert min_rank <= max_rank, "not an actual value"
        assert min_rank - tolerance <= probability * len(values) <= max_rank + tolerance


@pytest.fixture(params=["odd", "supplied"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_test_data_dir("sf0.1")


def test_revenue_quartiles_are_within_rank_error(spark, data_dir):
    revenue = read_pandas(data_dir).revenue
    (row,) = revenue_quartiles_approx(spark, data_dir).collect()
    assert_within_rank_error(row, revenue[np.isfinite(revenue)])


def test_category_quartiles_are_within_rank_error(spark, data_dir):
    pdf = read_pandas(data_dir)
    pdf = pdf[np.isfinite(pdf.revenue)]
    groups = {}
    for dimension in DIMENSIONS:
        for category, revenue in zip(pdf[dimension], pdf.revenue):
            groups.setdefault((dimension, category), []).append(revenue)
    rows = category_quartiles_approx(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        assert_within_rank_error(row, groups[row.dimension, row.category])


def test_merged_sketches_are_within_rank_error(spark):
    df = spark.range(400_000, numPartitions=16).select(exp(randn(1) * 3).alias("value"))
    assert_within_rank_error(
        approx_quartiles(df, "value").first(), df.toArrow()["value"].to_numpy()
    )


def test_empty_input_yields_null_quartiles(spark, empty_dir):
    assert collect_tuples(revenue_quartiles_approx(spark, empty_dir)) == [
        (0, None, None, None)
    ]
    assert collect_tuples(category_quartiles_approx(spark, empty_dir)) == []


def test_exact_quartiles_match_numpy(either_spark):
    rows = [
        (name, value)
        for name, values in EDGE_CASE_GROUPS.items()
        for value in [*values, None, math.nan, math.inf]
    ]
    actual = exact_quartiles(
        create_local_dataframe(either_spark, rows, "name string, value double"),
        "value",
        ["name"],
    ).collect()
    assert {row.name for row in actual} == set(EDGE_CASE_GROUPS)
    for name, count, *quartiles in actual:
        assert count == len(EDGE_CASE_GROUPS[name])
        expected = np.quantile(EDGE_CASE_GROUPS[name], list(QUARTILES.values()))
        np.testing.assert_allclose(quartiles, expected, rtol=1e-14, atol=5e-324)


def test_column_quartiles_handle_low_cardinality_and_all_null_columns(spark):
    rows = [(i % 2, float(i % 5), None) for i in range(40)]
    df = create_local_dataframe(spark, rows, "flag int, rating double, blank double")
    assert_same_rows(
        collect_tuples(column_quartiles(df, df.columns)),
        [
            ("flag", 40, 0.0, 0.0, 0.0, 1.0, 1.0),
            ("rating", 40, 0.0, 1.0, 2.0, 3.0, 4.0),
            ("blank", 0, *[None] * 5),
        ],
    )
