"""Tests for ties, half-cent rounding and extreme amounts, with hand-calculated expected results."""

import pytest

from tests.odd_tables import make_restaurant
from tests.support import collect_tuples, write_tables
from tillcast.functions.money import format_dollars, mean_amount, format_ratio
from tillcast.plans import categories, distributions
from tillcast.sources.tables import create_local_dataframe

# The mean for "b" is 1.005, which rounds up to tie with "B", "a" and the null city.
REVENUES = [
    ("b", 1.00),
    ("b", 1.01),
    ("a", 1.01),
    ("B", 1.01),
    (None, 1.01),
    ("c", -1.00),
    ("c", -1.01),
    ("d", None),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = [
        make_restaurant(i, city=city, revenue=revenue)
        for i, (city, revenue) in enumerate(REVENUES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"), {"restaurants": rows}, files=2
    )


def test_half_cents_round_away_from_zero_and_ties_break_by_name(either_spark, data_dir):
    profile_df = categories.category_revenue_profile(either_spark, data_dir).filter(
        "dimension = 'city'"
    )
    ranking = [
        ("B", 1, 1.01),
        ("a", 1, 1.01),
        ("b", 2, 1.01),
        (None, 1, 1.01),
        ("c", 2, -1.01),
        ("d", 1, None),
    ]
    assert (
        collect_tuples(
            profile_df.orderBy("revenue_rank").select(
                "category", "row_count", "avg_revenue"
            )
        )
        == ranking
    )

    report = (
        categories.actual_revenue_report(either_spark, data_dir)
        .orderBy("revenue_rank")
        .collect()
    )
    for section, expected in (
        ("city", ranking),
        ("top_combination", ranking),
        ("best_combination", ranking[:1]),
    ):
        assert [
            (row.city, row.row_count, row.avg_revenue)
            for row in report
            if row.section == section
        ] == expected


def test_max_revenue_falls_into_last_bin(spark, data_dir):
    nonempty_df = (
        distributions.revenue_histogram(spark, data_dir)
        .filter("row_count > 0")
        .select("bin", "row_count")
    )
    assert sorted(collect_tuples(nonempty_df)) == [(0, 2), (39, 5)]


def test_mean_of_large_amounts_does_not_overflow(spark):
    df = create_local_dataframe(spark, [(1e303,), (3e303,)], "amount double")
    assert df.agg(mean_amount("amount")).first()[0] == pytest.approx(2e303)


def test_number_formatting_rounds_half_to_even(spark):
    df = create_local_dataframe(
        spark, [(1234.125,), (-87.375,), (0.03125,), (None,)], "figure double"
    )
    expected = [
        ("$1,234.12", "1234.1250"),
        ("$-87.38", "-87.3750"),
        ("$0.03", "0.0312"),
        (None, None),
    ]
    assert (
        collect_tuples(df.select(format_dollars("figure"), format_ratio("figure")))
        == expected
    )
