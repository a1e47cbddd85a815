"""Writing test tables and comparing results."""

import json
import math
import os
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tillcast.learning.recipes import BOOSTED, FOREST, TREE, Lineup, Search
from tillcast.schema import TABLE_SCHEMAS

# Models that suit tables of a few hundred rows. ``test_accuracy`` covers the standard ones.
SMALL_MODEL_SUITE = Lineup(
    tree=TREE.with_settings(maxDepth=4),
    forest=FOREST.with_settings(numTrees=12, maxDepth=5),
    boosted=BOOSTED.with_settings(maxIter=5, maxDepth=3),
)
SMALL_GRID = Search(depths=(1, 3), tree_counts=(2, 4), folds=3)


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_tables(data_dir, tables, files=1):
    """Add rows, given as dicts, to the named tables, dealt over the given number of new files."""
    for name, rows in tables.items():
        folder = Path(data_dir) / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            table = pa.Table.from_pylist(
                rows[part::files], to_arrow_schema(TABLE_SCHEMAS[name])
            )
            pq.write_table(table, folder / f"part-{part}-{uuid4().hex}.parquet")
    return str(data_dir)


def run_sql(statement, data_dir):
    """The result of a DuckDB statement over a folder's tables, as an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def read_pandas(data_dir, name="restaurants"):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pandas()


def to_pandas(frame, *index):
    """A result as a pandas frame, indexed and sorted by the given columns."""
    return frame.toArrow().to_pandas().set_index(list(index)).sort_index()


def compute_reference_metrics(actual, predicted):
    """RMSE, MAE and R2 by their definitions."""
    residual = np.asarray(actual) - np.asarray(predicted)
    squared = np.mean(residual**2)
    return [math.sqrt(squared), np.mean(np.abs(residual)), 1 - squared / np.var(actual)]


def read_json(path):
    return json.loads(Path(path).read_text())


def collect_tuples(frame):
    return [tuple(row) for row in frame.collect()]


def executed_plan(frame):
    """The physical plan that a frame ran with."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _value_sort_key(value, digits):
    if isinstance(value, (list, tuple)):
        return 1, [_value_sort_key(item, digits) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.{digits}g}"))
    return (0, 0) if value is None else (1, value)


def _sort_key(row):
    """Orders rows by their last digits only where nothing else tells them apart."""
    return _value_sort_key(row, 8), _value_sort_key(row, 17)


def _values_match(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        # Tight enough to notice one cent in a hundred million dollars.
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """The same rows in any order, with numbers equal up to floating-point error."""
    assert len(actual) == len(expected)
    if sorted(map(repr, actual)) == sorted(map(repr, expected)):
        return
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(got, wanted), f"{got} is not {wanted}"


def assert_matches_sql(frame, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert (
        frame.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(
        collect_tuples(frame), [tuple(row.values()) for row in expected.to_pylist()]
    )
