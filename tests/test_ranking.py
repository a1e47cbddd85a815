"""Tests that ranks, running totals and lookup joins match brute-force results under each size-based strategy."""

import random
from collections import Counter

import pytest

from tests.support import assert_same_rows, executed_plan, collect_tuples
from tillcast.operators.lookups import join_lookup
from tillcast.operators.ranking import (
    count_dominating_rows,
    descending_order,
    rank_rows,
    with_running_total,
)
from tillcast.sources.tables import create_local_dataframe


def make_skewed_rows(count=150):
    """Generate rows where a third share one hot key and some have a null key."""
    rng = random.Random(8)
    keys = [
        "hot" if number % 3 == 0 else rng.choice([None, "", "a", "b", f"rare{number}"])
        for number in range(count)
    ]
    return [(key, number, rng.randint(0, 5)) for number, key in enumerate(keys)]


def make_skewed_df(spark):
    return create_local_dataframe(
        spark, make_skewed_rows(), "key string, number int, weight int"
    )


def test_running_totals_restart_in_each_group(either_spark):
    totals, expected = Counter(), []
    for key, number, weight in make_skewed_rows():
        totals[key] += weight
        expected.append((key, number, weight, totals[key]))
    assert_same_rows(
        collect_tuples(
            with_running_total(
                make_skewed_df(either_spark), "weight", ["number"], ["key"], "sum"
            )
        ),
        expected,
    )


def test_ranks_put_nulls_last_and_break_ties_by_code_point(either_spark):
    names = ["", "B", "a", "Ｐ", "🍔", None]
    sorted_rows = [(value, name) for value in (9.0, 2.5, -1.0, None) for name in names]
    df = create_local_dataframe(
        either_spark, sorted_rows[::-1], "figure double, name string"
    )
    ranked = collect_tuples(
        rank_rows(df, descending_order("figure", "name"), [], "rank")
    )
    assert_same_rows(ranked, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)])


@pytest.mark.parametrize("count", [1, 2, 64])
def test_dominating_row_counts_match_pairwise_comparison(spark, count):
    rng = random.Random(count)
    points = [
        (float(rng.randint(0, 9)), float(rng.randint(0, 9))) for _ in range(count)
    ]
    expected = [
        (
            gain,
            risk,
            sum(
                other != (gain, risk) and other[0] >= gain and other[1] <= risk
                for other in points
            ),
        )
        for gain, risk in points
    ]
    df = create_local_dataframe(spark, points, "gain double, risk double")
    assert_same_rows(
        collect_tuples(count_dominating_rows(df, higher="gain", lower="risk")), expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_does_not_drop_or_duplicate_rows(either_spark, how):
    labels = {"hot": 1, "": 2, "a": 3, "absent": 4}
    lookup_df = create_local_dataframe(
        either_spark, [*labels.items(), (None, 5)], "key string, label int"
    )
    expected = [
        (*row, labels.get(row[0]))
        for row in make_skewed_rows()
        if how == "left" or row[0] in labels
    ]
    assert_same_rows(
        collect_tuples(
            join_lookup(make_skewed_df(either_spark), lookup_df, ["key"], how)
        ),
        expected,
    )


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark, cramped_spark):
    def get_join_plan(session):
        lookup_df = create_local_dataframe(
            session, [("hot", 1)], "key string, label int"
        )
        return executed_plan(join_lookup(make_skewed_df(session), lookup_df, ["key"]))

    assert "BroadcastHashJoin [key" in get_join_plan(spark)
    (join_line,) = (
        line
        for line in get_join_plan(cramped_spark).splitlines()
        if "Join [key" in line
    )
    assert "SortMergeJoin" in join_line and "_salt" in join_line
