"""Encode raw rows as feature vectors, using a category vocabulary learned from the training set.

The vocabulary is a lookup table applied with joins. MLlib's ``StringIndexer`` would collect all categories on one
node, break frequency ties in UTF-16 order, and pass the one-hot encoder an empty name, which it rejects.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import accumulate, starmap

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillcast.functions.dates import DATE_FEATURES, date_features, parse_strict_date
from tillcast.functions.numbers import all_finite, is_finite, columns_to_array, quoted
from tillcast.operators.lookups import join_lookup
from tillcast.operators.ranking import descending_order, rank_rows
from tillcast.operators.reshape import unpivot_dimensions
from tillcast.operators.splits import TEST, TRAIN
from tillcast.operators.staging import measure, pin
from tillcast.operators.summaries import with_date_features
from tillcast.schema import Roles
from tillcast.session import MAX_SLOTS
from tillcast.sources.folders import Folder
from tillcast.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

# Feature vectors longer than this usually indicate free text in a categorical column.
_SUSPECT_SLOTS = 200_000

# The ``source`` value for measure slots. All other slots use the name of their source column.
MEASURE_SOURCE = "x_features"


def _index_by_frequency(counts_df: DataFrame) -> DataFrame:
    sort_keys = [isnull("category"), *descending_order("train_rows", "category")]
    ranked_df = rank_rows(counts_df, sort_keys, ["dimension"], "category_index")
    return ranked_df.withColumn("category_index", col("category_index") - 1)


def count_rows_by_category_index(
    split_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Index the training set's categories and count the train and test rows that map to each index.

    The last index of each dimension has a null category and covers nulls and values unseen in training.
    """
    count_exprs = {
        f"{side}_rows": count_if(col("side") == side) for side in (TRAIN, TEST)
    }
    counts = unpivot_dimensions(split_df, dimensions, ["side"]).groupBy(
        "dimension", "category"
    )
    counts = counts.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    unknown_df = create_local_dataframe(
        split_df.sparkSession,
        [(name, None, 0, 0) for name in dimensions],
        counts.schema.toDDL(),
    )
    merged_df = (
        counts.withColumn("category", when(col("train_rows") > 0, col("category")))
        .union(unknown_df)
        .groupBy("dimension", "category")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    return _index_by_frequency(merged_df).select(
        "dimension", "category_index", "category", *count_exprs
    )


class Encoder:
    """Encodes a row as feature vector slots: one-hot category indicators, then date features, then measures.

    A null or unseen category is encoded as all zeros.
    """

    def __init__(self, stored_vocabulary: DataFrame, roles: Roles):
        self.roles = roles
        self._vocabulary = measure(stored_vocabulary)
        cardinalities = dict(stored_vocabulary.groupBy("dimension").count().collect())
        self.sizes = {name: cardinalities.get(name, 0) for name in roles.dimensions}
        self.first_slots = dict(
            zip(self.sizes, accumulate(self.sizes.values(), initial=0))
        )
        self.numbers = (*DATE_FEATURES, *roles.measures)
        self.indicator_count = sum(self.sizes.values())
        self.slot_count = self.indicator_count + len(self.numbers)
        self.input_columns = (*self._index_columns(), "_numbers")

    @classmethod
    def learn(cls, train_df: DataFrame, roles: Roles) -> Encoder:
        """Index each dimension's non-null values from 0 by descending frequency, breaking ties in code point order."""
        counts_df = (
            unpivot_dimensions(train_df, roles.dimensions)
            .dropna(subset="category")
            .groupBy("dimension", "category")
            .agg(count("*").alias("train_rows"))
        )
        return cls(pin(_index_by_frequency(counts_df)), roles)

    def save(self, folder: Folder) -> None:
        """Write the vocabulary and column roles to ``folder``."""
        folder.write_table("vocabulary", self._vocabulary.frame)
        folder.write_json("roles", asdict(self.roles))

    @classmethod
    def load(cls, folder: Folder) -> Encoder:
        """Load an encoder written by ``save``."""
        saved_roles = folder.read_json("roles")
        roles = Roles(
            **{
                role: tuple(value) if isinstance(value, list) else value
                for role, value in saved_roles.items()
            }
        )
        return cls(folder.read_table("vocabulary"), roles)

    def slots(self) -> DataFrame:
        """Return one row per feature with its zero-based ``slot``, ``slot_name`` and ``source``."""
        vocabulary_df = self._vocabulary.frame
        slot_offsets = create_map(
            *(lit(item) for entry in self.first_slots.items() for item in entry)
        )
        indicators_df = vocabulary_df.select(
            (slot_offsets[col("dimension")] + col("category_index")).alias("slot"),
            concat_ws("=", "dimension", "category").alias("slot_name"),
            col("dimension").alias("source"),
        )
        numeric_slots = (
            (slot, name, self.roles.date if name in DATE_FEATURES else MEASURE_SOURCE)
            for slot, name in enumerate(self.numbers, self.indicator_count)
        )
        schema = "slot int, slot_name string, source string"
        return indicators_df.union(
            create_local_dataframe(vocabulary_df.sparkSession, numeric_slots, schema)
        )

    def with_indexes(
        self, rows: DataFrame, dimensions: Sequence[str] | None = None
    ) -> DataFrame:
        """Add a ``<dimension>_index`` column per dimension. Null and unseen categories map to the vocabulary size."""
        for name in dimensions or self.sizes:
            index_col = f"{name}_index"
            size = self.sizes[name]
            lookup_df = self._vocabulary.frame.filter(col("dimension") == name).select(
                col("category").alias(name), col("category_index").alias(index_col)
            )
            rows = join_lookup(
                rows, replace(self._vocabulary, frame=lookup_df), [name], "left"
            )
            rows = rows.withColumn(index_col, coalesce(index_col, lit(size)))
        return rows

    def hot_slots(self) -> Column:
        """Return the active one-hot slots in ascending order. Requires the columns added by ``with_indexes``."""
        slots = (
            when(
                col(f"{name}_index") < size,
                col(f"{name}_index") + self.first_slots[name],
            )
            for name, size in self.sizes.items()
        )
        return array_compact(array(*slots))

    def inputs(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return each row's ``keep`` columns, a ``has_inputs`` flag, and the input columns that ``vectorize`` expects.

        ``has_inputs`` is false for rows with an invalid date or a non-finite measure. Their numeric features are
        zero-filled so that they can be scored in the same scan as the valid rows.
        """
        roles = self.roles
        passthrough_cols = dict.fromkeys([*keep, *roles.dimensions])
        projected_df = rows.select(
            *passthrough_cols,
            col(roles.date).alias("_date"),
            columns_to_array(roles.measures).alias("_measures"),
        )
        numeric_features = when(
            col("has_inputs"), concat(columns_to_array(DATE_FEATURES), "_measures")
        )
        flagged_df = (
            with_date_features(projected_df, "_date")
            .withColumn("has_inputs", isnotnull("_date") & all_finite("_measures"))
            .withColumn(
                "_numbers",
                numeric_features.otherwise(array_repeat(lit(0.0), len(self.numbers))),
            )
        )
        return self.with_indexes(flagged_df).select(
            *keep, "has_inputs", *self._index_columns(), "_numbers"
        )

    def usable_inputs(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return ``inputs`` for rows usable in training or evaluation: those with a finite label and valid features."""
        return (
            self.inputs(rows.filter(is_finite(self.roles.label)), keep)
            .filter("has_inputs")
            .drop("has_inputs")
        )

    def unchecked_inputs(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Like ``usable_inputs``, but leave it to downstream tasks to detect rows with null or non-finite features.

        Spark then builds one array per row and never traverses it again, which halves the cost of a read.
        """
        roles = self.roles
        date_cols = (
            feature.cast("double")
            for feature in date_features(parse_strict_date(roles.date)).values()
        )
        numeric_features = (
            array(*date_cols, *map(quoted, roles.measures))
            .cast("array<double>")
            .alias("_numbers")
        )
        projected_df = rows.filter(is_finite(roles.label)).select(
            *dict.fromkeys([*keep, *roles.dimensions]), numeric_features
        )
        return self.with_indexes(projected_df).select(*keep, *self.input_columns)

    def with_changed_number(
        self,
        inputs_df: DataFrame,
        override_index: Column,
        overrides: Sequence[tuple[str, float]],
    ) -> DataFrame:
        """Override one numeric feature per row with ``overrides[override_index]``. An out-of-range index is a no-op."""
        feature_index = get(
            lit([self.numbers.index(name) for name, _ in overrides]).cast("array<int>"),
            override_index,
        )
        value = get(
            lit([value for _, value in overrides]).cast("array<double>"), override_index
        )
        before = F.slice("_numbers", 1, feature_index)
        after = F.slice("_numbers", feature_index + 2, len(self.numbers))
        return inputs_df.withColumn(
            "_numbers", coalesce(concat(before, array(value), after), "_numbers")
        )

    def vectorize(self, inputs_df: DataFrame) -> DataFrame:
        """Replace each row's category indexes and numeric features with an assembled ``features`` vector."""
        self.check_width(inputs_df.sparkSession)
        # Declaring sizes in metadata avoids extra MLlib scans. It drops the last index, reserved for unseen values.
        sizes = {name: size for name, size in self.sizes.items() if size}
        code_cols, indicator_cols = (
            [f"_{name}_{suffix}" for name in sizes] for suffix in ("code", "indicators")
        )
        prepared_df = inputs_df.select(
            "*",
            _with_ml_attributes(
                array_to_vector(col("_numbers")), "_vector", num_attrs=len(self.numbers)
            ),
            *(
                _with_ml_attributes(
                    col(f"{name}_index").cast("double"),
                    code_col,
                    type="nominal",
                    num_vals=size + 1,
                )
                for code_col, (name, size) in zip(code_cols, sizes.items())
            ),
        )
        if sizes:
            prepared_df = (
                OneHotEncoder(inputCols=code_cols, outputCols=indicator_cols)
                .fit(prepared_df)
                .transform(prepared_df)
            )
        assembled_df = VectorAssembler(
            inputCols=[*indicator_cols, "_vector"], outputCol="features"
        ).transform(prepared_df)
        return assembled_df.drop(
            *self._index_columns(), *code_cols, *indicator_cols, "_numbers", "_vector"
        )

    def flatten(self, inputs_df: DataFrame) -> DataFrame:
        """Like ``vectorize``, but produce ``features`` as a plain dense array that other tools can read."""

        def one_hot_encode(name: str, size: int) -> Column:
            # Slice a zero-padded 1 so that it lands at the category index, or outside the slice for an unseen value.
            zeros = array_repeat(lit(0.0), size)
            return F.slice(
                concat(zeros, lit([1.0]), zeros), size + 1 - col(f"{name}_index"), size
            )

        features = concat(*starmap(one_hot_encode, self.sizes.items()), "_numbers")
        return inputs_df.withColumn("features", features).drop(
            *self._index_columns(), "_numbers"
        )

    def check_width(self, spark: SparkSession) -> None:
        """Raise ``ValueError`` if the slot count exceeds the session limit, and warn if it is unusually high."""
        limit = MAX_SLOTS.of(spark)
        message = f"The categories {self.sizes} make {self.slot_count} slots, and each task holds figures for all."
        if 0 < limit < self.slot_count:
            raise ValueError(
                f"{message} Clean the categories, or raise {MAX_SLOTS.key}."
            )
        if self.slot_count > _SUSPECT_SLOTS:
            log.warning(message)

    def _index_columns(self) -> list[str]:
        return [f"{name}_index" for name in self.sizes]


def _with_ml_attributes(column: Column, name: str, **attributes) -> Column:
    return column.alias(name, metadata={"ml_attr": attributes})
