"""Final report on the restaurants table, built from the models that other jobs fit and cache."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    when,
)

from tillcast.functions.money import format_dollars, format_ratio
from tillcast.learning.experiments import compare_trials
from tillcast.learning.recipes import DEPTH_GRID, DEFAULT_MODEL_SUITE, Lineup, Search
from tillcast.operators.evaluation import prediction_rollups
from tillcast.operators.lookups import join_lookup
from tillcast.operators.profiles import build_category_rankings
from tillcast.plans.predictions import holdout_experiment
from tillcast.schema import DIMENSIONS
from tillcast.session import run_concurrently
from tillcast.sources.folders import Folder
from tillcast.sources.tables import read_restaurants

# Maximum entries per ranking in the text summary. The output tables contain the full rankings.
_MAX_LISTED_NAMES = 10
_MAX_DISPLAY_CHARS = 40


def final_model_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
    search: Search = DEPTH_GRID,
) -> DataFrame:
    """Summarize the four base models, the tuned model, and the best city, brand and service type, in dollars.

    All five models are evaluated on the same holdout set, and the best base model is flagged. Writes the
    ``predicted_revenue`` and ``actual_revenue`` rankings, highest first, and the text report ``summary.txt``.
    """
    output = Folder.for_job(spark, "final_model_summary", output_dir)
    experiment = holdout_experiment(spark, data_dir, model_dir)
    trials, tuning = run_concurrently(
        spark, [lambda: experiment.trials(lineup), lambda: experiment.tune(search)]
    )

    predicted_df = prediction_rollups(
        tuning.winner.predictions(), "revenue", DIMENSIONS
    )
    predicted_df = output.write_table(
        "predicted_revenue", predicted_df.orderBy("dimension", "predicted_rank")
    )
    actual_df = build_category_rankings(
        read_restaurants(spark, data_dir), "revenue", DIMENSIONS
    )
    actual_df = output.write_table(
        "actual_revenue", actual_df.orderBy("section", "revenue_rank")
    )

    model_names = [trial.name for trial in (*trials, tuning.winner)]
    model_metrics = compare_trials(trials, beside=[tuning.winner]).select(
        array_position(lit(model_names), col("model"))
        .cast("int")
        .alias("report_order"),
        *("model", "test_rows", "rmse", "mae", "r2"),
        format_dollars("rmse").alias("rmse_text"),
        format_dollars("mae").alias("mae_text"),
        format_ratio("r2").alias("r2_text"),
        "is_best",
    )
    best_df = actual_df.filter("section = 'best_combination'").select(
        *(col(name).alias(f"best_{name}") for name in DIMENSIONS),
        format_dollars("avg_revenue").alias("best_revenue_text"),
    )
    summary = join_lookup(model_metrics, best_df, keys=[]).orderBy("report_order")
    output.write_text(
        "summary.txt", _format_summary(summary.collect(), predicted_df, actual_df)
    )
    return summary


def _format_category(category_col: str) -> Column:
    """Quote a category to make stray whitespace visible, and truncate long values such as pasted notes."""
    truncated = regexp_replace(
        category_col, rf"(?s)\A(.{{{_MAX_DISPLAY_CHARS}}}).+", "$1..."
    )
    return coalesce(concat(lit('"'), truncated, lit('"')), lit("(none)"))


def _format_summary(
    model_rows: Sequence[Row], predicted_df: DataFrame, actual_df: DataFrame
) -> str:
    def collect_top_entries(
        ranking: DataFrame,
        section_col: str,
        rank_col: str,
        amount_col: str,
        label: Column,
    ) -> list[Row]:
        line = format_string("%2d. %s: %s", rank_col, label, format_dollars(amount_col))
        return (
            ranking.filter(col(rank_col) <= _MAX_LISTED_NAMES)
            .orderBy(rank_col)
            .select(section_col, line)
            .collect()
        )

    top_predicted = collect_top_entries(
        predicted_df,
        "dimension",
        "predicted_rank",
        "avg_predicted",
        _format_category("category"),
    )
    labels = (
        when(col("section").rlike(f"^{name}$|combination"), _format_category(name))
        for name in DIMENSIONS
    )
    top_actual = collect_top_entries(
        actual_df, "section", "revenue_rank", "avg_revenue", concat_ws(" / ", *labels)
    )
    rankings = [
        *(
            (f"Average predicted revenue by {name}", top_predicted, name)
            for name in DIMENSIONS
        ),
        *(
            (f"Average actual revenue by {name}", top_actual, name)
            for name in DIMENSIONS
        ),
        ("Top combinations", top_actual, "top_combination"),
        ("Best combination", top_actual, "best_combination"),
    ]
    lines = [f"Models, measured on {model_rows[0].test_rows} held-out restaurants"]
    for row in model_rows:
        metrics_text = f"RMSE {row.rmse_text}, MAE {row.mae_text}, R2 {row.r2_text}"
        lines.append(
            f"{row.report_order:2}. {row.model}: {metrics_text}{' (best)' if row.is_best else ''}"
        )
    for title, entries, target_section in rankings:
        lines += [
            "",
            title,
            *(line for section, line in entries if section == target_section),
        ]
    return "\n".join(lines) + "\n"
