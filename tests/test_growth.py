"""Trees grown on binned rows, which is how large tables are fitted. Here every table counts as large."""

import gc
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, isnotnull, when

from tests.support import (
    compute_reference_metrics,
    executed_plan,
    to_pandas,
    collect_tuples,
)
from tillcast.learning import growth, mapped, scenarios
from tillcast.learning.encoding import Encoder
from tillcast.learning.examples import Examples
from tillcast.learning.experiments import Experiment
from tillcast.learning.models import FittedModel
from tillcast.learning.recipes import BOOSTED, FOREST, LINEAR, TREE, WIDE_GRID, Search
from tillcast.learning.trees import (
    Bins,
    Ensemble,
    count_edges_below,
    finite_row_indices,
)
from tillcast.learning.tuning import fold_errors, out_of_fold_predictions
from tillcast.operators.splits import holdout_split, random_folds, with_split
from tillcast.schema import Roles
from tillcast.sources.folders import Folder
from tillcast.sources.tables import create_local_dataframe

ROLES = Roles(
    key="id",
    label="revenue",
    dimensions=("city", "brand"),
    date="opened",
    measures=("seats", "rating"),
)
SMALL_BOOSTED = BOOSTED.with_settings(maxIter=3, maxDepth=3, subsamplingRate=1.0)
SMALL_FOREST = FOREST.with_settings(numTrees=20, maxDepth=5)


@pytest.fixture(scope="module")
def rows(spark):
    random, rows = np.random.default_rng(7), []
    for key in range(1500):
        city, brand = (
            ["Ashby", "Brill", "Crewe", None][index]
            for index in random.integers(4, size=2)
        )
        seats = random.normal(50, 10)
        rating = float(random.integers(5))
        revenue = (
            30 * seats + 150 * rating + 500 * (brand == "Brill") + random.normal(0, 40)
        )
        rows.append(
            (
                key,
                revenue,
                city,
                brand,
                "2020-01-01",
                seats,
                rating if key % 97 else None,
            )
        )
    schema = "id long, revenue double, city string, brand string, opened string, seats double, rating double"
    return create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="module", autouse=True)
def every_table_is_large():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillcast.learning.examples._MOST_ROWS_AS_VECTORS", 0)
        patch.setattr(growth, "_TREES_PER_CHECKPOINT", 2)
        yield


def fit(recipe, rows):
    return FittedModel.fit(recipe, Examples(holdout_split(rows, "id"), ROLES))


def scores(model, rows):
    return to_pandas(model.score(rows, ["id", "revenue"]).where("is_scored"), "id")


@pytest.fixture(scope="module")
def boosted(rows):
    return fit(SMALL_BOOSTED, rows)


@pytest.fixture(scope="module")
def forest(rows):
    return fit(SMALL_FOREST, rows)


def test_without_random_draws_the_trees_are_those_of_mllib(rows, boosted, monkeypatch):
    monkeypatch.setattr("tillcast.learning.examples._MOST_ROWS_AS_VECTORS", 10**6)
    expected = fit(SMALL_BOOSTED, rows)
    assert isinstance(boosted.predictor, Ensemble) and not isinstance(
        expected.predictor, Ensemble
    )
    assert (boosted.train_rows, boosted.label_range) == (
        expected.train_rows,
        expected.label_range,
    )
    np.testing.assert_allclose(
        scores(boosted, rows).prediction, scores(expected, rows).prediction
    )
    np.testing.assert_allclose(
        boosted.predictor.importances(), expected.predictor.featureImportances.toArray()
    )


def test_only_known_settings_are_taken_from_mllib():
    assert all(
        map(growth.can_grow, [TREE, FOREST, BOOSTED, WIDE_GRID.candidate(6, 80)])
    )
    assert not any(
        map(growth.can_grow, [LINEAR, BOOSTED.with_settings(lossType="absolute")])
    )


@pytest.mark.parametrize("largest", [10**3, 10**12])
def test_a_histogram_is_exact_for_small_and_large_targets(largest):
    random = np.random.default_rng(1)
    bins = Bins([300], [[0.5, 1.5]])
    codes = random.integers(bins.widths, size=(900, 2)).astype(bins.code_type)
    weights, sums = random.integers(
        [[1], [-largest]], [[4], [largest]], (2, 900)
    ).astype(float)
    cells = (codes + [0, 301]).T.ravel()
    expected = [np.bincount(cells, np.tile(line, 2), 304) for line in (weights, sums)]
    np.testing.assert_array_equal(
        bins.histogram(codes, np.arange(900), np.arange(2), weights, sums), expected
    )


@pytest.mark.parametrize(
    ("categories", "largest"), [(3, 1), (300, 10**3), (3, 2 * 10**12), (70_000, 10**3)]
)
def test_columns_counted_together_give_the_histograms_of_each_alone(
    categories, largest
):
    random = np.random.default_rng(2)
    bins = Bins([categories], [list(range(edges)) for edges in (31, 0, 1, 8, 31, 4)])
    codes = random.integers(bins.widths, size=(6000, 7)).astype(
        bins.code_type, order="F"
    )
    weights, sums = random.integers(
        [[1], [-largest]], [[4], [largest]], (2, 6000)
    ).astype(float)
    groups = np.split(random.permutation(6000), [1, 1500])
    columns = np.array([0, 1, 2, 3, 4, 6])
    for own, histogram in zip(
        groups, bins.histograms(codes, groups, columns, weights, sums), strict=True
    ):
        for line, found in zip((weights, sums), histogram, strict=True):
            expected = [
                np.bincount(codes[own, column], line[own], bins.widths[column])
                for column in columns
            ]
            np.testing.assert_array_equal(found, np.concatenate(expected))


@pytest.mark.parametrize("edges", [[], [0.0], [-1.5, 0.5, 2.0]])
def test_a_value_on_an_edge_belongs_to_the_bin_below(edges):
    values = np.arange(-3, 3, 0.25)
    np.testing.assert_array_equal(
        count_edges_below(edges, values), np.searchsorted(edges, values)
    )


def test_rows_are_followed_to_the_wanted_leaves_only(boosted):
    bins = boosted.predictor.bins
    tree = boosted.predictor.trees[0]
    codes = np.random.default_rng(3).integers(bins.widths, size=(500, len(bins.widths)))
    drawn = np.arange(0, 500, 2)
    leaves = tree.leaves(codes, drawn)
    wanted = np.unique(leaves)[::2].tolist()
    found = tree.rows_in(wanted, np.asfortranarray(codes), drawn)
    np.testing.assert_equal(found, {leaf: drawn[leaves == leaf] for leaf in wanted})
    assert tree.rows_in(wanted, codes, drawn[:0]) == {}


@pytest.mark.parametrize("share", [0, 2])
def test_a_forest_is_the_same_whether_its_nodes_are_read_by_column_or_by_row(
    rows, forest, monkeypatch, share
):
    monkeypatch.setattr(growth, "_SHARE_READ_BY_COLUMN", share)
    np.testing.assert_equal(
        fit(SMALL_FOREST, rows).predictor.trees, forest.predictor.trees
    )


def test_rows_and_slots_are_drawn_at_their_rates():
    keys = np.arange(100_000)
    for with_replacement, variance in ((False, 0.16), (True, 0.8)):
        sampling = growth.Sampling(
            42, 0.8, with_replacement, slots=30, slots_offered=10
        )
        first, second = (sampling.weights(keys, tree) for tree in (0, 1))
        found = first.mean(), first.var(), np.corrcoef(first, second)[0, 1]
        assert found == pytest.approx((0.8, variance, 0), abs=0.02)
    offered = np.array([sampling.offered((0, node)) for node in range(3000)])
    assert set(offered.sum(axis=1)) == {10} and offered.mean(axis=0) == pytest.approx(
        1 / 3, abs=0.04
    )


def test_a_saved_ensemble_predicts_as_the_fitted_one(spark, rows, boosted, tmp_path):
    boosted.save(Folder(spark, str(tmp_path)))
    assert scores(FittedModel.load(Folder(spark, str(tmp_path))), rows).equals(
        scores(boosted, rows)
    )


def test_errors_by_tree_count_are_those_of_the_predictions(rows, boosted):
    errors = boosted.squared_errors(
        boosted.encoder.usable_inputs(rows, ["revenue"]), [1, 3]
    )
    scored = scores(boosted, rows)
    assert (
        errors[1]
        > errors[3]
        == pytest.approx(
            compute_reference_metrics(scored.revenue, scored.prediction)[0] ** 2
        )
    )


def test_one_usable_row_is_all_that_is_predicted(rows):
    model = fit(FOREST, rows.where("id IN (1, 97)"))
    assert set(scores(model, rows).prediction) == {rows.where("id = 1").first().revenue}


def test_a_forest_is_the_same_on_any_tasks_and_takes_no_more_than_the_cores(
    spark, rows, forest, monkeypatch
):
    for name, value in {
        "_ROWS_WORTH_A_TASK": 1,
        "_ROWS_DEALT_TOGETHER": 20,
        "_CELLS_PER_PASS": 5000,
    }.items():
        monkeypatch.setattr(growth, name, value)
    examples = Examples(holdout_split(rows.repartition(3), "id"), ROLES)
    with examples.binned() as binned:
        assert binned.blocks.getNumPartitions() == spark.sparkContext.defaultParallelism
        np.testing.assert_equal(
            FittedModel.fit(SMALL_FOREST, examples).predictor.trees,
            forest.predictor.trees,
        )
    held_out = scores(forest, rows.where("id % 5 = 0"))
    assert compute_reference_metrics(held_out.revenue, held_out.prediction)[2] > 0.7


def test_the_best_alternative_is_found_without_copying_rows(rows, forest, monkeypatch):
    monkeypatch.delattr(scenarios, "_with_variants")
    monkeypatch.setattr(scenarios, "_VARIANTS_AT_ONCE", 4)
    plans = rows.where("id < 60")
    choices = rows.select("city", "brand").dropna().distinct()
    variants = plans.drop("city", "brand").crossJoin(choices).unionByName(plans)
    scored = forest.score(variants, ["id", "city", "brand"]).where("is_scored")
    values = {row[:3]: row.prediction for row in scored.collect()}
    pairs = sorted(collect_tuples(choices))
    expected = []
    for key, *own in (
        plan
        for plan in collect_tuples(plans.select("id", "city", "brand"))
        if plan in values
    ):
        candidates = {pair: values[(key, *pair)] for pair in [tuple(own), *pairs]}
        best = max(candidates, key=candidates.get)
        named = (None, None) if best == tuple(own) else best
        expected.append(
            (key, candidates[tuple(own)], len(candidates), candidates[best], *named)
        )
    assert sorted(
        collect_tuples(scenarios.find_best_alternatives(forest, plans, "id", choices))
    ) == sorted(expected)


def test_mean_responses_are_found_without_copying_rows(rows, forest, monkeypatch):
    monkeypatch.delattr(scenarios, "_with_variants")
    changes = [("seats", 62.0), ("rating", 1.5), ("seats", 40.0)]
    count, unchanged, means = scenarios.mean_responses(forest, rows, changes)
    scored = scores(forest, rows)
    assert (count, unchanged) == pytest.approx(
        (len(scored), scored.prediction.mean()), rel=1e-12
    )
    for name, value in changes:
        expected = scores(
            forest, rows.withColumn(name, when(isnotnull(name), value))
        ).prediction.mean()
        assert means[name, value] == pytest.approx(expected, rel=1e-12)


def test_a_pass_leaves_its_worker_few_objects_to_collect(spark):
    def objects_after_a_pass(blocks):
        gc.unfreeze()
        growth._compute_histograms(
            Bins([], [[]]), growth.Sampling(42, 1.0, False, 1, 1), {}, blocks
        )
        yield len(gc.get_objects())

    assert (
        spark.sparkContext.parallelize([], 1).mapPartitions(objects_after_a_pass).sum()
        < 1000
    )


@pytest.mark.parametrize("largest", [10**3, 2 * 10**12])
def test_a_node_with_most_rows_is_counted_without_picking_them_out(largest):
    class Unpickable(np.ndarray):
        take = None

    random = np.random.default_rng(4)
    bins = Bins([40], [list(range(31)), [0.5]])
    codes = random.integers(bins.widths, size=(6000, 3)).astype(
        bins.code_type, order="F"
    )
    weights, sums = random.integers(
        [[1], [-largest]], [[4], [largest]], (2, 6000)
    ).astype(float)
    own = random.permutation(6000)[:4800]
    columns = np.arange(3)
    (found,) = bins.histograms(codes.view(Unpickable), [own], columns, weights, sums)
    np.testing.assert_array_equal(
        found, bins.histogram(codes, own, columns, weights[own], sums[own])
    )


def test_tasks_map_the_binned_rows_from_files_that_go_with_the_examples(rows):
    examples = Examples(holdout_split(rows, "id"), ROLES)
    with examples.binned() as binned:
        files = binned.blocks.flatMap(
            lambda block: [array.base.filename for array in block]
        ).collect()
    (folder,) = {Path(file).parent for file in files}
    assert sorted(folder.iterdir()) == sorted(map(Path, files))
    del examples, binned
    gc.collect()
    assert not folder.exists() and folder.parent.exists()


def test_the_trees_are_the_same_where_the_shared_folder_is_not_mounted(
    spark, rows, boosted, monkeypatch
):
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: "hdfs://cluster/tmp"
    )
    assert mapped.create_mmap_dir(spark) is None
    np.testing.assert_equal(
        fit(SMALL_BOOSTED, rows).predictor.trees, boosted.predictor.trees
    )


@pytest.mark.parametrize(
    ("least", "sizes"), [(1, [3, 1, 4, 2]), (4, [4, 4, 2]), (99, [10])]
)
def test_blocks_are_joined_in_order_until_they_are_large_enough(least, sizes):
    joined = [
        keys
        for (keys,) in growth._joined(zip(np.split(np.arange(10), [3, 4, 8])), least)
    ]
    assert list(map(len, joined)) == sizes and np.concatenate(joined).tolist() == list(
        range(10)
    )


def test_numbers_are_checked_only_in_the_rows_that_a_step_needs(
    spark, rows, tmp_path, monkeypatch
):
    rows.write.parquet(str(tmp_path / "rows"))
    examples = Examples(
        holdout_split(spark.read.parquet(str(tmp_path / "rows")), "id"), ROLES
    )
    frames = [examples.sides_for(BOOSTED)[1]]

    def recorded(method):
        return lambda frame, *arguments: frames.append(frame) or method(
            frame, *arguments
        )

    for name in ("toArrow", "mapInArrow"):
        monkeypatch.setattr(type(rows), name, recorded(getattr(type(rows), name)))
    with examples.binned() as binned:
        assert (
            binned.label_figures()[0]
            == rows.where("id % 5 <> 0 AND rating IS NOT NULL").count()
        )
    held_out, drawn, packed = (
        next(
            line
            for line in executed_plan(frame).splitlines()
            if "Filter " in line and "% 5" in line
        )
        for frame in frames
    )
    assert held_out.index("% 5") < held_out.index("array_max")
    assert drawn.index("xxhash64") < drawn.index("array_max")
    assert "array_max" not in packed


def test_all_depths_of_a_fold_are_measured_in_one_read_of_its_rows(rows, monkeypatch):
    steps = []
    map_in_arrow = type(rows).mapInArrow
    search = Search((1, 2), (1, 2), folds=2)

    def recorded(frame, step, schema):
        steps.append(step.__name__)
        return map_in_arrow(frame, step, schema)

    monkeypatch.setattr(type(rows), "mapInArrow", recorded)
    errors = {row[:3]: row.rmse for row in fold_errors(rows, search, ROLES).collect()}
    assert steps.count("measure") == search.folds and len(set(errors.values())) == 8

    dealt = random_folds(rows, "id", search.folds)
    alone = FittedModel.fit(
        search.candidate(2, 1), Examples(with_split(dealt, col("fold") == 1), ROLES)
    )
    scored = scores(alone, dealt.where("fold = 1"))
    assert errors[2, 1, 1] == pytest.approx(
        compute_reference_metrics(scored.revenue, scored.prediction)[0]
    )


def test_folds_are_encoded_by_their_usable_rows_without_reading_the_measures_again(
    rows, monkeypatch
):
    learned_from, learn = [], Encoder.learn
    monkeypatch.setattr(
        Encoder,
        "learn",
        lambda train, roles: learned_from.append(train) or learn(train, roles),
    )
    predicted = to_pandas(
        out_of_fold_predictions(rows, TREE.with_settings(maxDepth=1), 2, ROLES), "id"
    )
    assert len(predicted) == rows.where("rating IS NOT NULL").count()
    assert sorted(train.count() for train in learned_from) == sorted(
        predicted.fold.value_counts()
    )
    assert not any(set(ROLES.measures) & set(train.columns) for train in learned_from)


@pytest.mark.parametrize(
    ("categories", "largest"), [(3, 10**3), (300, 2 * 10**12), (70_000, 10**3)]
)
def test_nodes_are_counted_from_bundled_codes_without_fetching_single_columns(
    categories, largest
):
    edges = [
        list(range(count)) for count in (31, 0, 1, 8, 31, 4, 31, 31, 20, 31, 31, 31)
    ]
    random = np.random.default_rng(5)
    bins = Bins([categories], edges)
    columns = np.arange(13)
    codes = random.integers(bins.widths, size=(6000, 13)).astype(
        bins.code_type, order="F"
    )
    weights, sums = random.integers(
        [[1], [-largest]], [[4], [largest]], (2, 6000)
    ).astype(float)
    groups = np.split(random.permutation(6000), [1, 1500])
    found = bins.histograms(
        np.zeros_like(codes), groups, columns, weights, sums, bins.bundled(codes)
    )
    expected = [
        bins.histogram(codes, own, columns, weights[own], sums[own]) for own in groups
    ]
    np.testing.assert_array_equal(found, expected)


@pytest.mark.parametrize("share", [0, 0.05, 0.2, 1])
def test_rows_given_as_a_mask_reach_the_same_leaves(boosted, share):
    random = np.random.default_rng(6)
    bins = boosted.predictor.bins
    tree = boosted.predictor.trees[0]
    codes = random.integers(bins.widths, size=(900, len(bins.widths)))
    is_drawn = random.random(900) < share
    leaves = tree.leaves(codes)
    found = tree.rows_in(np.unique(leaves).tolist(), np.asfortranarray(codes), is_drawn)
    np.testing.assert_equal(
        found,
        {
            leaf: np.flatnonzero(is_drawn & (leaves == leaf))
            for leaf in leaves[is_drawn]
        },
    )


@pytest.mark.parametrize("count", [1, 64, 333])
def test_rows_followed_as_bits_arrive_where_they_do_one_by_one(forest, count):
    bins = forest.predictor.bins
    trees = [*forest.predictor.trees, growth._build_tree([growth._leaf(0, 1.0)])]
    codes = np.random.default_rng(9).integers(
        bins.widths, size=(count, len(bins.widths))
    )
    columns = [0, 1, 2, 5, 6]
    for column, found in zip(
        [None, *columns],
        Ensemble(bins, trees, ()).arrivals(codes, columns),
        strict=True,
    ):
        is_open = np.arange(len(bins.widths)) == column
        expected = [
            np.bincount(
                tree.possible_leaves(codes, is_open)[1], minlength=len(tree.left)
            )
            for tree in trees
        ]
        np.testing.assert_array_equal(found, np.hstack(expected))


def test_the_bins_are_pickled_once_for_all_levels_of_a_tree(rows, monkeypatch):
    pickled = []
    reduce_code = cloudpickle.Pickler.reducer_override

    def recorded(pickler, value):
        pickled.append(type(value))
        return reduce_code(pickler, value)

    with Examples(holdout_split(rows, "id"), ROLES).binned() as binned:
        monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", recorded)
        (tree,) = growth.fit_ensemble(TREE.with_settings(maxDepth=3), binned, ()).trees
    assert len(tree.left) == 15 and pickled.count(Bins) == 1


def test_weights_that_are_counted_apart_have_the_type_of_their_table(monkeypatch):
    added = []
    monkeypatch.setattr(
        np,
        "add",
        SimpleNamespace(
            at=lambda table, _, line: added.append(table.dtype == line.dtype)
        ),
    )
    codes = np.zeros((5000, 1), np.uint8)
    weights = np.ones(5000, np.uint8)
    sums = np.full(5000, 1e12)
    Bins([], [[0.5]]).histograms(codes, [np.arange(5000)], np.arange(1), weights, sums)
    assert added == [True, True]


def test_histograms_are_sent_in_lots_that_merge_whichever_nodes_a_task_has():
    random = np.random.default_rng(8)
    whole = {
        (1, node): random.integers(3, size=node + 1) * np.array([[300.0], [-7.0]])
        for node in range(40)
    }
    some = {place: histogram for place, histogram in whole.items() if place[1] % 3 == 0}
    sent = [*growth._compact(some), *growth._compact(whole)]
    assert len(sent) == 6 and len(dict(sent)) == 3
    np.testing.assert_equal(
        growth._merged(sent),
        {place: own * (1 + (place in some)) for place, own in whole.items()},
    )


def test_slots_drawn_for_many_nodes_at_once_are_the_lowest_draws_of_each():
    sampling = growth.Sampling(42, 0.8, True, slots=30, slots_offered=10)
    places = [(3, node) for node in range(50)]
    for place, offered in zip(places, sampling.offered_to(places), strict=True):
        assert set(np.flatnonzero(offered)) == set(
            growth.hash_to_uniform(np.arange(30), 42, *place).argsort()[:10]
        )
    assert len(sampling.offered_to([])) == 0


def test_a_linear_model_from_moments_is_that_of_all_rows(rows, monkeypatch):
    handed, fit_rows = [], LinearRegression.fit
    monkeypatch.setattr(
        LinearRegression,
        "fit",
        lambda line, own: handed.append(own.count()) or fit_rows(line, own),
    )
    recipe = LINEAR.with_settings(regParam=5.0)
    spread = rows.repartition(3)
    found = fit(recipe, spread)
    monkeypatch.setattr("tillcast.learning.examples._MOST_ROWS_AS_VECTORS", 10**6)
    expected = fit(recipe, spread)
    assert handed == [2 * (found.encoder.slot_count + 1), found.train_rows]
    np.testing.assert_allclose(
        found.predictor.coefficients, expected.predictor.coefficients, atol=1e-4
    )
    assert found.intercept == pytest.approx(expected.intercept, abs=1e-3)


@pytest.mark.parametrize("sizes", [[], [3], [32, 130], [70_000]])
@pytest.mark.parametrize(
    ("least", "greatest"), [(-9, 9), (0, 10**9), (-(10**10), 1), (-(10**11), 10**11)]
)
def test_a_large_node_is_counted_exactly_from_bundled_codes_alone(
    sizes, least, greatest
):
    random = np.random.default_rng(10)
    bins = Bins(sizes, [list(range(count)) for count in (31, 0, 1, 8, 31)])
    codes = random.integers(bins.widths, size=(20_000, len(bins.widths))).astype(
        bins.code_type, order="F"
    )
    weights = random.integers(1, 9, 20_000, np.uint8)
    sums = random.integers(least, greatest, 20_000).astype(float)
    own = random.permutation(20_000)[:17_001]
    columns = np.arange(len(bins.widths))
    (found,) = bins.histograms(
        np.zeros_like(codes), [own], columns, weights, sums, bins.bundled(codes)
    )
    for line, totals in zip((weights, sums), found, strict=True):
        expected = [
            np.bincount(codes[own, column], line[own], bins.widths[column])
            for column in columns
        ]
        np.testing.assert_array_equal(totals, np.concatenate(expected))


def test_the_upper_levels_of_a_forest_count_one_child_of_each_split(rows, monkeypatch):
    counted, merged = [], growth._merged
    with Examples(holdout_split(rows, "id"), ROLES).binned() as binned:
        monkeypatch.setattr(
            growth,
            "_merged",
            lambda sent: counted.extend(found := merged(sent)) or found,
        )
        trees = growth.fit_ensemble(
            SMALL_FOREST.with_settings(maxDepth=2), binned, (0, 1)
        ).trees
    assert len(counted) == len(trees) + sum(len(tree.left) > 1 for tree in trees)


@pytest.mark.parametrize(("cells_kept", "share"), [(0, 0), (0, 2), (3000, 0.1)])
def test_a_forest_is_the_same_however_many_of_its_nodes_are_counted(
    rows, forest, monkeypatch, cells_kept, share
):
    limits = {
        "_CELLS_COLLECTED": cells_kept,
        "_SHARE_READ_BY_COLUMN": share,
        "_CELLS_PER_PASS": 2500,
    }
    for name, value in (
        limits | {"_ROWS_WORTH_A_TASK": 400, "_ROWS_DEALT_TOGETHER": 20}
    ).items():
        monkeypatch.setattr(growth, name, value)
    np.testing.assert_equal(
        fit(SMALL_FOREST, rows).predictor.trees, forest.predictor.trees
    )


def test_tasks_tell_the_usable_rows_as_spark_does(spark, rows):
    faults = [None, np.nan, np.inf, -np.inf]
    odd = [(1.0, "2020-01-01", fault) for fault in faults] + [
        (fault, "2020-01-01", 1.0) for fault in faults
    ]
    odd += [
        (1.0, opened, 1.0) for opened in (None, "2020-02-30", "2020-1-1", "2024-02-29")
    ]
    records = [
        (-key, revenue, None, "Dent", day, 3.0, rating)
        for key, (revenue, day, rating) in enumerate(odd, 1)
    ]
    table = rows.union(create_local_dataframe(spark, records, rows.schema.toDDL()))
    encoder = Encoder.learn(rows, ROLES)
    unchecked = encoder.unchecked_inputs(table, ["id"])
    assert "array_max" not in executed_plan(
        unchecked
    ) and "concat" not in executed_plan(unchecked)
    found, expected = (
        frame.orderBy("id").toArrow()
        for frame in (unchecked, encoder.usable_inputs(table, ["id"]))
    )
    assert (
        found.take(finite_row_indices(found["_numbers"].combine_chunks())).to_pylist()
        == expected.to_pylist()
    )


@pytest.mark.parametrize(("chosen", "expected"), [(None, "512"), ("4096", "4096")])
def test_a_large_table_is_read_in_short_batches_unless_the_session_has_chosen(
    spark, rows, chosen, expected
):
    session = spark.newSession()
    key = "spark.sql.parquet.columnarReaderBatchSize"
    session.conf.unset(key)
    if chosen:
        session.conf.set(key, chosen)
    Examples(
        holdout_split(
            create_local_dataframe(session, rows.take(5), rows.schema.toDDL()), "id"
        ),
        ROLES,
    )
    assert session.conf.get(key) == expected


def test_all_tree_models_are_tested_on_rows_that_are_binned_once(
    spark, rows, tmp_path, monkeypatch
):
    given, predict = [], FittedModel.predict
    monkeypatch.setattr(
        FittedModel,
        "predict",
        lambda model, test: given.append(test) or predict(model, test),
    )
    experiment = Experiment(
        holdout_split(rows, "id"), Folder(spark, str(tmp_path)), ROLES
    )
    trials = experiment.trials([TREE.with_settings(maxDepth=3), SMALL_BOOSTED])
    assert (
        len(given) == 2 and given[0] is given[1] and "_numbers" not in given[0].columns
    )
    for trial in trials:
        scored = trial.model().score(
            rows.where("id % 5 = 0"), ["id", "city", "brand", "revenue"]
        )
        assert to_pandas(trial.predictions(), "id").equals(
            to_pandas(scored.where("is_scored").drop("is_scored"), "id")
        )


def test_the_fits_of_a_search_share_the_cores_instead_of_each_taking_all(
    rows, monkeypatch
):
    tasks, grow_together = [], growth._grow_together

    def recorded(blocks, *arguments):
        tasks.append(blocks.getNumPartitions())
        return grow_together(blocks, *arguments)

    monkeypatch.setattr(growth, "_grow_together", recorded)
    monkeypatch.setattr(growth, "_ROWS_WORTH_A_TASK", 250)
    assert (
        fold_errors(rows, Search((1, 2), (1,), folds=2), ROLES)
        .where("rmse > 0")
        .count()
        == 4
    )
    assert tasks == [1] * 4
