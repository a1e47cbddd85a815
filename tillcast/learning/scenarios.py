"""What-if scoring: predictions of a fitted model with a row's categories or one of its measures overridden.

Each row is expanded, encoded, scored and aggregated within one task, so variants are never shuffled or materialized.
An ``Ensemble`` also avoids copying the row, because it scores all variants in a single traversal of each tree.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillcast.learning.models import FittedModel
from tillcast.learning.trees import Ensemble
from tillcast.operators.lookups import join_lookup
from tillcast.operators.ranking import rank_rows
from tillcast.operators.staging import stage
from tillcast.session import BROADCAST_BYTES, TASK_ROWS

# Variant ID of the unmodified row. Other variants are numbered from 1.
_BASELINE_VARIANT = 0
_VARIANTS_AT_ONCE = 512


def _repartition_inputs(inputs: DataFrame, key: str, rows: int) -> DataFrame:
    """Repartition the inputs by key, sizing the partition count for a workload of ``rows`` rows."""
    spark = inputs.sparkSession
    return inputs.repartition(
        max(
            spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS.of(spark))
        ),
        key,
    )


def _with_variants(
    inputs: DataFrame, key: str, rows: int, num_variants: int
) -> DataFrame:
    """Explode roughly ``rows`` input rows into one per ``variant``, repartitioning first for the expanded size."""
    variant_ids = sequence(lit(_BASELINE_VARIANT), lit(num_variants))
    return _repartition_inputs(inputs, key, rows * num_variants).withColumn(
        "variant", explode(variant_ids)
    )


def _best_variants_single_pass(
    model: FittedModel, inputs: DataFrame, key: str, variants_df: DataFrame
) -> DataFrame:
    """Select each row's best variant from ``variants_df``, a small table of ``variant`` IDs and category indexes."""
    ensemble = model.predictor
    input_columns = model.encoder.input_columns
    columns = [input_columns.index(name) for name in variants_df.columns[1:]]
    variants = np.array([indexes for _, *indexes in sorted(variants_df.collect())])

    def select_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, *features in (batch.columns for batch in batches):
            codes = ensemble.bins.codes(features)
            best_score = prediction = ensemble.predict(codes)
            best_id = np.full(len(codes), _BASELINE_VARIANT)
            count = np.ones(len(codes), np.int64)
            for start in range(0, len(variants), _VARIANTS_AT_ONCE):
                chunk = variants[start : start + _VARIANTS_AT_ONCE]
                scores = ensemble.predict_variants(codes, columns, chunk)
                count += (codes[:, None, columns] != chunk).any(axis=2).sum(axis=1)
                best_id = np.where(
                    scores.max(axis=1) > best_score,
                    start + scores.argmax(axis=1) + 1,
                    best_id,
                )
                best_score = np.maximum(best_score, scores.max(axis=1))
            results = {
                "prediction": prediction,
                "candidate_count": count,
                "best_prediction": best_score,
            }
            yield pa.record_batch(
                {key: keys, **results, "variant": best_id.astype(np.int32)}
            )

    schema = (
        "prediction double, candidate_count long, best_prediction double, variant int"
    )
    return inputs.select(key, *input_columns).mapInArrow(
        select_best, f"{inputs.select(key).schema.toDDL()}, {schema}"
    )


def find_best_alternatives(
    model: FittedModel, rows: DataFrame, key: str, choices: DataFrame
) -> DataFrame:
    """Find the combination of dimension values with the highest prediction for each scorable row.

    Candidates are the row's current combination and the distinct rows of ``choices``. Ties favour the current one, then
    break by name. Returns the ``key``, ``prediction``, ``candidate_count``, ``best_prediction`` and
    ``best_<dimension>``, which is null when the current combination is best.
    """
    dimensions = choices.columns
    indexes = [f"{name}_index" for name in choices.columns]
    numbered = model.encoder.with_indexes(
        rank_rows(choices.distinct(), dimensions, [], "variant"), dimensions
    )
    lookup = stage(
        numbered.select(
            "variant",
            *(col(name).alias(f"best_{name}") for name in dimensions + indexes),
        )
    )

    inputs = model.encoder.inputs(rows, [key]).filter(
        col("has_inputs") & lit(model.predictor is not None)
    )
    if isinstance(model.predictor, Ensemble) and lookup.bytes <= BROADCAST_BYTES.of(
        rows.sparkSession
    ):
        overrides = lookup.frame.select(
            "variant", *(col(f"best_{index}").alias(index) for index in indexes)
        )
        results = _best_variants_single_pass(
            model, _repartition_inputs(inputs, key, rows.count()), key, overrides
        )
    else:
        variants = join_lookup(
            _with_variants(inputs, key, rows.count(), lookup.rows),
            lookup,
            ["variant"],
            "left",
        )
        deduped = variants.filter(
            ~expr(" AND ".join(f"{index} <=> best_{index}" for index in indexes))
        )
        candidates = model.predict(
            deduped.withColumns(
                {name: coalesce(f"best_{name}", name) for name in indexes}
            )
        )
        results = candidates.groupBy(key).agg(
            F.max(when(col("variant") == _BASELINE_VARIANT, col("prediction"))).alias(
                "prediction"
            ),
            F.count("*").alias("candidate_count"),
            F.max("prediction").alias("best_prediction"),
            F.min(struct(-col("prediction"), "variant"))["variant"].alias("variant"),
        )
    return join_lookup(results, lookup, ["variant"], "left").drop(
        "variant", *(f"best_{index}" for index in indexes)
    )


def _mean_responses_single_pass(
    model: FittedModel, inputs: DataFrame, changes: Sequence[tuple[str, float]]
) -> tuple[int, float | None, dict[tuple[str, float], float]]:
    """Compute ``mean_responses`` for an ``Ensemble`` from each change's effect on the leaf row counts."""
    ensemble, encoder, changes = model.predictor, model.encoder, sorted(changes)
    variants = {}
    for name in dict(changes):
        index = encoder.numbers.index(name)
        values = [value for measure, value in changes if measure == name]
        variants[len(encoder.sizes) + index] = np.searchsorted(
            ensemble.bins.edges[index], values
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_count, total, leaf_counts = 0, 0.0, 0
        for codes in (ensemble.bins.codes(batch.columns) for batch in batches):
            row_count = row_count + len(codes)
            total = total + ensemble.predict(codes).sum()
            leaf_counts += ensemble.arrivals(codes, list(variants))
        if row_count:
            sums = np.hstack(
                [total, *ensemble.total_effects(leaf_counts, variants).values()]
            )
            yield pa.record_batch(
                {
                    "variant": range(len(sums)),
                    "rows": [row_count] * len(sums),
                    "total": sums,
                }
            )

    sums = inputs.select(*encoder.input_columns).mapInArrow(
        sum_partition, "variant long, rows long, total double"
    )
    means = sorted(
        sums.groupBy("variant")
        .agg(F.sum("rows"), F.sum("total") / F.sum("rows"))
        .collect()
    )
    if not means:
        return 0, None, {}
    (_, count, mean), *effects = means
    baseline, *responses = np.clip(
        [mean, *(mean + effect for _, _, effect in effects)], *ensemble.limits
    ).tolist()
    return count, baseline, dict(zip(changes, responses))


def mean_responses(
    model: FittedModel, rows: DataFrame, changes: Sequence[tuple[str, float]]
) -> tuple[int, float | None, dict[tuple[str, float], float]]:
    """Return the usable row count, baseline mean prediction and partial dependence at each (measure, value) pair."""
    encoder, changes = model.encoder, list(dict.fromkeys(changes))
    key = encoder.roles.key
    if isinstance(model.predictor, Ensemble):
        return _mean_responses_single_pass(
            model,
            _repartition_inputs(encoder.usable_inputs(rows, [key]), key, rows.count()),
            changes,
        )
    variants = _with_variants(
        encoder.usable_inputs(rows, [key]), key, rows.count(), len(changes)
    )
    modified = encoder.with_changed_number(variants, col("variant") - 1, changes)
    # Clamp the mean so that rounding error cannot push it outside the range of identical predictions.
    mean = least(greatest(avg("prediction"), F.min("prediction")), F.max("prediction"))
    means = sorted(
        model.predict(modified).groupBy("variant").agg(F.count("*"), mean).collect()
    )
    if not means:
        return 0, None, {}
    (_, count, baseline), *responses = means
    return (
        count,
        baseline,
        {change: mean for change, (_, _, mean) in zip(changes, responses)},
    )
