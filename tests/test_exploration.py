"""Tests for the contents of every table written by the exploration job."""

import numpy as np
import pytest

from tests.support import assert_matches_sql, read_pandas, run_sql
from tillcast.plans import (
    categories_sql,
    correlations_sql,
    distributions_sql,
    openings_sql,
)
from tillcast.plans.exploration import write_exploration
from tillcast.sources.folders import Folder
from tillcast.sources.tables import read_restaurants

REFERENCE_QUERIES = {
    "revenue_correlations": correlations_sql.REVENUE_CORRELATIONS,
    "box_summaries": distributions_sql.BOX_PLOT_STATS,
    "revenue_summary": distributions_sql.REVENUE_MOMENTS,
    "revenue_histogram": distributions_sql.REVENUE_HISTOGRAM,
    "category_profiles": categories_sql.RANKED_CATEGORY_PROFILES,
    "date_feature_summary": f"FROM ({distributions_sql.COLUMN_DESCRIPTIONS}) WHERE contains(column_name, 'open')",
    "revenue_by_opening_year": openings_sql.REVENUE_BY_YEAR,
    "age_grid": openings_sql.AGE_GRID,
    "brand_type_cross": categories_sql.RANKED_FORMATS,
    "brand_type_pivot": categories_sql.FORMAT_PIVOT,
    "top_feature_matrix": correlations_sql.TOP_FEATURE_MATRIX,
    "top_feature_grids": correlations_sql.SCATTER_GRIDS,
}


@pytest.fixture(scope="module")
def tables(spark, odd_dir, tmp_path_factory):
    return write_exploration(
        read_restaurants(spark, odd_dir),
        Folder(spark, str(tmp_path_factory.mktemp("explored"))),
    )


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_table_matches_reference_query(tables, odd_dir, name):
    assert set(tables) == set(REFERENCE_QUERIES)
    columns = run_sql(REFERENCE_QUERIES[name], odd_dir).column_names
    assert_matches_sql(tables[name].select(*columns), REFERENCE_QUERIES[name], odd_dir)


def test_revenue_summary_includes_quartiles(tables, odd_dir):
    revenue = read_pandas(odd_dir).revenue
    summary = tables["revenue_summary"].first()
    expected = np.quantile(
        revenue[np.isfinite(revenue)], [0.25, 0.5, 0.75], method="inverted_cdf"
    )
    assert [summary.q1, summary.median, summary.q3] == list(expected)
