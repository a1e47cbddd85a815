"""Ingestion of raw CSV exports into a typed table.

The ``export_lines`` table archives the exports line by line. File-based jobs first restore them to
``<output_dir>/exports``. For files that are already on disk, use ``import_restaurants``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import columns_to_array
from tillcast.operators.summaries import mean_by, with_date_features
from tillcast.schema import DIMENSIONS, EXPORT_HEADER, MEASURES
from tillcast.session import clone_session
from tillcast.sources.export_files import Exports, read_exports, restore_archived_files
from tillcast.sources.exports import (
    get_archived_lines,
    resolve_file_layouts,
    infer_column_types,
    load_exports,
    rejected_lines,
)
from tillcast.sources.folders import Folder
from tillcast.sources.tables import read_table, table_file_name


def import_restaurants(
    spark: SparkSession, input_dir: str, data_dir: str, by_header: bool = True
) -> DataFrame:
    """Load the CSV files under ``input_dir`` into the ``restaurants`` table in ``data_dir`` and return it.

    Columns are mapped by name using each file's header, and a file with an invalid header is quarantined entirely.
    If ``by_header`` is false, columns are mapped by position. The exports have no primary key, so each record gets a
    surrogate key derived from its file and line number, which is deterministic across clusters.
    """
    lines, headers = read_exports(spark, input_dir)
    layouts = resolve_file_layouts(headers) if by_header else None
    if layouts and layouts.frame.filter("layout.refusal IS NULL").isEmpty():
        expected_columns = ", ".join([*EXPORT_HEADER[:6], "...", EXPORT_HEADER[-1]])
        raise ValueError(
            f"No file under {input_dir} has a header that names {expected_columns}."
        )
    return load_exports(
        lines,
        Folder(spark, str(data_dir)),
        table_file_name("restaurants"),
        ["record_id"],
        layouts,
    )


def restore_exports(data_dir: str, output: Folder) -> str:
    """Restore the archived exports as CSV files under ``output`` and return their directory."""
    return restore_archived_files(
        read_table(output.spark, data_dir, "export_lines"), output / "exports"
    )


def _restore_and_read_exports(data_dir: str, output: Folder) -> Exports:
    return read_exports(output.spark, restore_exports(data_dir, output))


def load_restaurant_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into the typed ``records`` table and write malformed lines to ``quarantine``.

    Returns the table read back from storage, with the measures combined into one array column.
    """
    output = Folder.for_job(spark, "load_restaurant_csv", output_dir)
    records = load_exports(_restore_and_read_exports(data_dir, output).lines, output)
    return records.select(
        "revenue",
        *DIMENSIONS,
        "open_date",
        columns_to_array(MEASURES).alias("features"),
    )


def import_exports_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into one typed table, mapping each file's columns by header name regardless of order.

    Each file must have exactly one header listing every column once, or the entire file goes to ``quarantine``. Lines
    that do not match their header are also quarantined. ``file_report`` records the line counts for every file.
    """
    output = Folder.for_job(spark, "import_exports_by_header", output_dir)
    lines, headers = _restore_and_read_exports(data_dir, output)
    records = load_exports(
        lines, output, keep=["file_name"], layouts=resolve_file_layouts(headers)
    )
    return records.select(
        "file_name",
        "revenue",
        *DIMENSIONS,
        "open_date",
        columns_to_array(MEASURES).alias("features"),
    )


def infer_csv_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each export column's type from its values, without a declared schema."""
    output = Folder.for_job(spark, "infer_csv_schema", output_dir)
    return output.write_table(
        "column_types", infer_column_types(*_restore_and_read_exports(data_dir, output))
    )


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and rejection reason of each export line that fails schema validation."""
    return rejected_lines(
        get_archived_lines(read_table(spark, data_dir, "export_lines"))
    ).drop("line_text")


def get_or_create_working_table(
    spark: SparkSession, data_dir: str, work_dir: str
) -> DataFrame:
    """Return the records with date features, building the table under ``work_dir`` if no completed build exists.

    All state is persisted in files, so a new session or process can resume from an earlier one. Date features are
    derived from the date strings during loading and recomputed from the parsed dates on every read.
    """

    def build_table(attempt_folder: Folder) -> None:
        load_exports(
            _restore_and_read_exports(data_dir, attempt_folder).lines,
            attempt_folder,
            "dated_records",
            extend=with_date_features,
        )

    return with_date_features(
        Folder(spark, str(work_dir)).build_once(build_table).read_table("dated_records")
    )


def reload_after_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the working table in one session, reload it from storage in another, and aggregate by opening month."""
    work_dir = Folder.for_job(spark, "reload_after_restart", output_dir).path
    get_or_create_working_table(clone_session(spark), data_dir, work_dir)
    reloaded_df = get_or_create_working_table(spark, data_dir, work_dir)
    age_aggs = F.min("days_open").alias("min_days_open"), F.max("days_open").alias(
        "max_days_open"
    )
    return mean_by(reloaded_df, ["open_year", "open_month"], "revenue", *age_aggs)
