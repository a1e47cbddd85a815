"""Streaming jobs that apply the batch operators incrementally as new files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, to_date, when

from tillcast.functions.numbers import finite_or_null
from tillcast.learning.models import load_or_fit_model
from tillcast.learning.recipes import LINEAR
from tillcast.operators.evaluation import error_metrics, with_residuals
from tillcast.operators.profiles import category_profiles
from tillcast.schema import DIMENSIONS, RESTAURANT_ROLES
from tillcast.sources.exports import (
    ACCEPTED,
    REJECTED,
    SKIPPED,
    get_archived_lines,
    classify_lines,
)
from tillcast.sources.folders import Folder
from tillcast.sources.tables import read_restaurants, stream_table
from tillcast.streaming.sinks import AppendTable, SnapshotTable, process_available
from tillcast.streaming.state import deduplicate_stream, state_on_disk


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming export lines to the typed table, and return line counts and total revenue per file.

    A single query classifies each line once and writes it to a partition of ``lines``: ``outcome=accepted`` for typed
    records, ``outcome=rejected`` for quarantined raw lines and their parse errors, or ``outcome=skipped`` for headers
    and empty lines. The three partitions therefore always reflect the same input offset. Read them through ``lines``,
    whose metadata log lists the committed files.
    """
    lines_df = classify_lines(
        get_archived_lines(stream_table(spark, data_dir, "export_lines"))
    )
    unparsed_text = when(col("outcome") != ACCEPTED, col("line_text")).alias(
        "line_text"
    )
    output_df = lines_df.select(
        "file_name", "line_no", "record.*", unparsed_text, "fault.*", "outcome"
    )
    table = AppendTable(
        output_df,
        Folder.for_job(spark, "stream_csv_ingest", output_dir),
        "lines",
        by=["outcome"],
    )
    process_available(table)

    counts = (
        count_if(col("outcome") == outcome).alias(f"{outcome}_rows")
        for outcome in (ACCEPTED, REJECTED, SKIPPED)
    )
    return (
        table.read()
        .groupBy("file_name")
        .agg(*counts, F.sum(finite_or_null("revenue")).alias("total_revenue"))
    )


def stream_category_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the revenue profile of each city, brand and service type as restaurant records arrive."""
    profiles_df = category_profiles(
        stream_table(spark, data_dir, "restaurants"), "revenue", DIMENSIONS
    )
    table = SnapshotTable(
        profiles_df,
        Folder.for_job(spark, "stream_category_profile", output_dir),
        "profiles",
    )
    process_available(table)
    return table.read()


def stream_score_planned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict revenue for incoming planned restaurants with a linear model trained on all existing restaurants.

    The first run fits and saves the model. Later runs load it, so all predictions in the table are comparable.
    """
    output = Folder.for_job(spark, "stream_score_planned", output_dir)
    model = load_or_fit_model(
        read_restaurants(spark, data_dir), LINEAR, RESTAURANT_ROLES, output / "model"
    )
    planned_df = stream_table(spark, data_dir, "planned_restaurants")
    table = AppendTable(
        model.score(planned_df, keep=["plan_id"]), output, "predictions"
    )
    process_available(table)
    return table.read()


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update error metrics per model and booking day, deduplicating forecasts by ``forecast_id``.

    Arbitrarily late forecasts must still count toward their booking day, so there is no watermark and IDs are never
    evicted. The deduplication state grows with the forecast log and is therefore stored on disk.
    """
    forecasts_df = with_residuals(
        stream_table(spark, data_dir, "revenue_forecasts"), "revenue"
    ).select(
        "forecast_id",
        "model_name",
        to_date("booked_at").alias("booked_day"),
        "revenue",
        "prediction",
    )
    metrics_df = error_metrics(
        deduplicate_stream(forecasts_df, "forecast_id"),
        "revenue",
        ["model_name", "booked_day"],
    ).drop("r2")
    table = SnapshotTable(
        metrics_df,
        Folder.for_job(spark, "stream_forecast_errors", output_dir),
        "daily_errors",
    )
    with state_on_disk(spark):
        process_available(table)
    return table.read()
