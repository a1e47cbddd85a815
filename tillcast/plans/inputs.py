"""Model input preparation: train/test splits, validation folds, category indexes and feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, try_divide

from tillcast.learning.encoding import Encoder, count_rows_by_category_index
from tillcast.operators.quality import is_usable
from tillcast.operators.reshape import unpivot_dimensions
from tillcast.operators.splits import (
    holdout_split,
    random_folds,
    random_split,
    count_split_rows,
    get_train_test,
)
from tillcast.schema import DIMENSIONS, RESTAURANT_ROLES, SEED
from tillcast.session import run_concurrently
from tillcast.sources.folders import Folder
from tillcast.sources.tables import read_restaurants, read_table


def random_train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Randomly split the restaurants 80/20, reproducibly across clusters, and report the train and test sizes."""
    split_df = random_split(
        read_restaurants(spark, data_dir).select("record_id", "city"),
        "record_id",
        seed=seed,
    )
    output = Folder.for_job(spark, "random_train_test_split", output_dir)
    output.report("split_sizes", count_split_rows(split_df).first().asDict())
    return split_df


def assign_validation_folds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign the restaurants to folds, reproducibly across clusters, and report the fold sizes."""
    folds_df = random_folds(
        read_restaurants(spark, data_dir).select("record_id", "city"),
        "record_id",
        folds,
        seed,
    )
    fold_sizes = folds_df.agg(
        *(count_if(col("fold") == fold).alias(f"fold_{fold}") for fold in range(folds))
    )
    Folder.for_job(spark, "assign_validation_folds", output_dir).report(
        "fold_sizes", fold_sizes.first().asDict()
    )
    return folds_df


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the training set's cities, brands and service types, and count the train and test rows per index."""
    return count_rows_by_category_index(
        holdout_split(read_restaurants(spark, data_dir), "record_id"), DIMENSIONS
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories of planned restaurants that are null or absent from the existing restaurants."""
    planned_df = read_table(spark, data_dir, "planned_restaurants")
    join_keys = ["dimension", "category"]
    known_categories = unpivot_dimensions(
        read_restaurants(spark, data_dir), DIMENSIONS
    ).distinct()
    return (
        unpivot_dimensions(planned_df, DIMENSIONS)
        .groupBy(*join_keys)
        .agg(count("*").alias("planned_rows"))
        .join(known_categories.withColumn("is_known", lit(True)), join_keys, "left")
        .filter(isnull("is_known"))
        .select(
            *join_keys,
            "planned_rows",
            try_divide("planned_rows", lit(planned_df.count())).alias("planned_share"),
        )
    )


def one_hot_planned_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categories of planned restaurants using an encoder fitted on all existing restaurants."""
    encoder = Encoder.learn(read_restaurants(spark, data_dir), RESTAURANT_ROLES)
    planned_df = read_table(spark, data_dir, "planned_restaurants").select(
        "plan_id", *DIMENSIONS
    )
    return encoder.with_indexes(planned_df).select(
        "plan_id",
        "city_index",
        "brand_index",
        col("service_type_index").alias("type_index"),
        lit(encoder.indicator_count).alias("slot_count"),
        encoder.hot_slots().alias("hot_slots"),
    )


def prepare_model_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert valid restaurant rows to labelled feature vectors using an encoder fitted on the training set.

    Writes the vector slot names to ``slots`` and reports the input and skipped row counts for each split.
    """
    split_df = holdout_split(read_restaurants(spark, data_dir), "record_id")
    output = Folder.for_job(spark, "prepare_model_inputs", output_dir)

    def fit_encoder_and_write_slots() -> Encoder:
        train_df, _ = get_train_test(split_df)
        encoder = Encoder.learn(train_df, RESTAURANT_ROLES)
        output.write_table("slots", encoder.slots())
        return encoder

    def report_row_counts() -> None:
        subsets = {
            "given": split_df,
            "skipped": split_df.filter(~is_usable(RESTAURANT_ROLES)),
        }
        output.report(
            "row_counts",
            {
                name: count_split_rows(df).first().asDict()
                for name, df in subsets.items()
            },
        )

    encoder, _ = run_concurrently(
        spark, [fit_encoder_and_write_slots, report_row_counts]
    )
    return encoder.flatten(
        encoder.usable_inputs(split_df, keep=["record_id", "side", "revenue"])
    )
