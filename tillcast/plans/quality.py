"""Data quality checks for newly loaded restaurants: table shape, missing values and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.operators.quality import (
    find_duplicate_groups,
    count_missing_values,
    is_usable,
    build_quality_report,
    find_invalid_rows,
    schema_profile,
)
from tillcast.operators.splits import holdout_split
from tillcast.schema import DIMENSIONS, MEASURES, RESTAURANT_ROLES
from tillcast.sources.folders import Folder
from tillcast.sources.tables import read_restaurants


def preview_restaurants(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first records by ``record_id``, with a subset of columns and the total row count."""
    restaurants = read_restaurants(spark, data_dir)
    preview = restaurants.select(
        "record_id", "revenue", *DIMENSIONS, "open_date", *MEASURES[:3]
    )
    total_rows = lit(restaurants.count()).cast("bigint")
    return preview.withColumn("total_rows", total_rows).orderBy("record_id").limit(rows)


def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the table's shape, its duplicate row count, and the columns that contain nulls or NaN.

    Excludes ``record_id``, which is not a data column. Writes the column types to ``schema.json``.
    """
    records = read_restaurants(spark, data_dir).drop("record_id")
    Folder.for_job(spark, "data_quality_report", output_dir).report(
        "schema", dict(records.dtypes)
    )
    return build_quality_report(records)


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data column's type and its counts of null, NaN and infinite values.

    Empty strings, placeholders such as ``N/A`` and invalid dates do not count as missing.
    """
    records = read_restaurants(spark, data_dir).drop("record_id")
    column_profile = schema_profile(records).select(
        "column_name",
        "column_no",
        "data_type",
        lit(records.count()).cast("bigint").alias("row_count"),
    )
    return column_profile.join(count_missing_values(records), "column_name")


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each group of duplicate records with its first and last ``record_id``."""
    return find_duplicate_groups(
        read_restaurants(spark, data_dir), "record_id", show=["city", "brand"]
    )


def unusable_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the records excluded from modelling, with the reasons, so that none is dropped silently.

    Writes the valid records to the ``complete_records`` table.
    """
    restaurants = holdout_split(read_restaurants(spark, data_dir), "record_id")
    output = Folder.for_job(spark, "unusable_records", output_dir)
    output.write_table(
        "complete_records", restaurants.filter(is_usable(RESTAURANT_ROLES))
    )
    return find_invalid_rows(restaurants, RESTAURANT_ROLES, keep=["record_id", "side"])
