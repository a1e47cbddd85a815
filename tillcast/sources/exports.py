"""Validate raw CSV export lines, load the valid ones and quarantine the rest with a rejection reason.

The functions share one input format, *lines*: a DataFrame with ``line_text``, ``is_header`` and any source metadata
columns. Lines may come from a folder of files or an archive table, in batch or streaming mode. The same rules always
apply: only the first line of a file is a header, only a zero-length line is empty, and fields are never trimmed and
never span lines.
"""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    from_csv,
    from_json,
    get,
    isnull,
    lit,
    posexplode_outer,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from tillcast.functions.csv_lines import (
    CSV_OPTIONS,
    VALUE_TYPES,
    first_invalid_numeric_column,
    matches_schema,
    parse_header,
    infer_type_index,
    split_raw_fields,
    reorder_fields,
    unquote_field,
)
from tillcast.operators.lookups import join_lookup
from tillcast.operators.reshape import with_column_names
from tillcast.operators.staging import StagedFrame, stage
from tillcast.schema import DIMENSIONS, EXPORT_HEADER, RECORD_SCHEMA
from tillcast.sources.folders import Folder

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

_PARSE_ERROR_TYPE = "struct<field_count: int, reason: string, bad_column: string>"
# Layout for files whose fields are already in schema order.
_POSITIONAL_LAYOUT = f"struct({len(RECORD_SCHEMA)} AS width, CAST(NULL AS array<int>) AS places, string(NULL) AS refusal)"


def get_archived_lines(archive_df: DataFrame) -> DataFrame:
    """Add ``is_header`` to an archive table that stores each line with its ``file_name`` and ``line_no``."""
    return archive_df.withColumn("is_header", col("line_no") == 1)


def resolve_file_layouts(headers_df: DataFrame) -> StagedFrame:
    """Derive the parsing ``layout`` for each ``file_name`` from its ``header``.

    A layout holds the header's field count (``width``), the schema columns' positions if they differ from the default
    (``places``), and the rejection reason for an invalid header (``refusal``). A header must contain each schema column
    exactly once, ignoring ASCII case. Extra columns are ignored.
    """
    expected = split(lit(",".join(EXPORT_HEADER).lower()), ",")
    actual = col("names")
    header_error = (
        when(actual.isNull(), "no_single_header")
        .when(size(array_except(expected, actual)) > 0, "missing_columns")
        .when(
            size(F.filter(actual, lambda name: array_contains(expected, name)))
            > size(expected),
            "repeated_columns",
        )
    )
    positions = transform(
        expected, lambda name: array_position(actual, name).cast("int") - 1
    )
    layout = struct(
        size(actual).alias("width"),
        when(actual != expected, positions).alias("places"),
        "refusal",
    )
    lowercase_header = translate(
        "header", string.ascii_uppercase, string.ascii_lowercase
    )
    validated_df = headers_df.withColumn(
        "names", parse_header(lowercase_header)
    ).withColumn("refusal", header_error)
    return stage(validated_df.select("file_name", layout.alias("layout")))


def classify_lines(
    lines_df: DataFrame, layouts: StagedFrame | None = None
) -> DataFrame:
    """Add each line's ``outcome``, plus a typed ``record`` if accepted or a parse error (``fault``) if rejected.

    Each line is validated and parsed once. Fields are mapped by the file's layout if given, and by position otherwise.
    Empty fields become null and text is preserved as is. All lines of a file with an invalid header are rejected.
    """
    with_layout_df = (
        join_lookup(lines_df, layouts, ["file_name"])
        if layouts
        else lines_df.withColumn("layout", expr(_POSITIONAL_LAYOUT))
    )
    width, positions, header_error = (
        col("layout")[name] for name in ("width", "places", "refusal")
    )
    reordered_line = when(positions.isNull(), col("line_text")).when(
        size("fields") == width, reorder_fields("fields", positions)
    )
    outcome = (
        when(header_error.isNotNull(), REJECTED)
        .when(col("is_header") | (col("line_text") == ""), SKIPPED)
        .when(matches_schema("in_schema_order", RECORD_SCHEMA), ACCEPTED)
        .otherwise(REJECTED)
    )
    field_count = size(split_raw_fields("line_text"))
    layout_error = coalesce(
        header_error,
        when(field_count < width, "too_few_fields").when(
            field_count > width, "too_many_fields"
        ),
    )
    parse_error = struct(
        field_count.alias("field_count"),
        coalesce(layout_error, lit("bad_number")).alias("reason"),
        when(
            layout_error.isNull(),
            first_invalid_numeric_column(
                split_raw_fields("in_schema_order"), RECORD_SCHEMA
            ),
        ).alias("bad_column"),
    )
    record = from_csv("in_schema_order", RECORD_SCHEMA.toDDL(), CSV_OPTIONS)
    return (
        with_layout_df.withColumn(
            "fields", when(positions.isNotNull(), split_raw_fields("line_text"))
        )
        .withColumn("in_schema_order", reordered_line)
        .withColumn("outcome", outcome)
        .select(
            *lines_df.columns,
            "outcome",
            when(col("outcome") == ACCEPTED, record).alias("record"),
            when(col("outcome") == REJECTED, parse_error).alias("fault"),
        )
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the raw data lines that fail schema validation, with ``field_count``, ``reason`` and ``bad_column``."""
    return (
        classify_lines(lines_df)
        .filter(col("outcome") == REJECTED)
        .select(*lines_df.columns, "fault.*")
        .drop("is_header")
    )


def load_exports(
    lines_df: DataFrame,
    output: Folder,
    table_name: str = "records",
    keep: Sequence[str] = (),
    layouts: StagedFrame | None = None,
    extend: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Load lines into a typed table in one scan and return it. ``keep`` retains input columns; ``extend`` adds more.

    Invalid lines go to ``quarantine`` and never fail the load. ``load_report.json`` holds line counts by outcome, and
    ``schema.json`` lists the columns. If ``keep`` includes ``file_name``, ``file_report`` holds the counts per file.
    """
    # Excluded lines store their data in the string columns, so a single write covers all lines without extra columns.
    reused_columns = dict(zip(("file_name", "line_text", "details"), DIMENSIONS))
    is_loaded = col("outcome") == ACCEPTED
    parsed_df = classify_lines(lines_df, layouts).withColumn(
        "details", to_json(struct("is_header", "fault"))
    )
    output_df = extend(
        parsed_df.select(
            *dict.fromkeys([*keep, *reused_columns]), "outcome", "record.*"
        )
        .withColumns(
            {
                target: when(is_loaded, col(target)).otherwise(col(source))
                for source, target in reused_columns.items()
            }
        )
        .select(*keep, *RECORD_SCHEMA.names, is_loaded.alias("is_loaded"))
    )
    records_df, raw_excluded_df = output.write_apart(
        table_name, output_df, "is_loaded", "left_out"
    )

    details = from_json("details", f"is_header boolean, fault {_PARSE_ERROR_TYPE}")
    excluded_df = (
        raw_excluded_df.select(*reused_columns.values())
        .toDF(*reused_columns)
        .withColumn("details", details)
        .select("*", "details.*")
    )
    output.write_table(
        "quarantine",
        excluded_df.filter("fault IS NOT NULL").select(
            "file_name", "line_text", "fault.*"
        ),
    )
    if "file_name" in keep:
        output.write_table(
            "file_report", _count_lines_per_file(records_df, excluded_df)
        )
    counts_df = excluded_df.agg(
        count("fault").alias("rejected_lines"),
        count_if(isnull("fault") & col("is_header")).alias("header_lines"),
        count_if(isnull("fault") & ~col("is_header")).alias("empty_lines"),
    )
    table_stats = {
        "columns": len(records_df.columns),
        "loaded_rows": records_df.count(),
    }
    output.write_json("schema", dict(records_df.dtypes))
    output.report("load_report", table_stats | counts_df.first().asDict())
    return records_df


def _count_lines_per_file(records_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    def count_lines(outcome: str) -> Column:
        return count_if(col("outcome") == outcome).alias(f"{outcome}_lines")

    excluded_outcomes_df = excluded_df.select(
        "file_name", when(isnull("fault"), SKIPPED).otherwise(REJECTED)
    )
    outcomes_df = records_df.select("file_name", lit(ACCEPTED).alias("outcome")).union(
        excluded_outcomes_df
    )
    return outcomes_df.groupBy("file_name").agg(
        *map(count_lines, (ACCEPTED, REJECTED, SKIPPED))
    )


def infer_column_types(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values at each column position of the most common header.

    Unlike Spark's schema inference, this does not trim values and supports only one date format, so a value that
    would be altered by loading causes its column to be inferred as string.
    """
    header_counts_df = (
        headers_df.dropna().groupBy(parse_header("header").alias("names")).count()
    )
    most_common_header = header_counts_df.orderBy(
        desc("count"), size("names").desc(), "names"
    ).first()
    column_names = most_common_header.names if most_common_header else EXPORT_HEADER
    type_ranges_df = (
        lines_df.filter(~col("is_header"))
        .select(
            posexplode_outer(
                F.slice(split_raw_fields("line_text"), 1, len(column_names))
            ).alias("position", "field")
        )
        .select("position", unquote_field("field").alias("value"))
        .select(
            "position",
            when(col("value") != "", infer_type_index("value")).alias("kind"),
        )
        .groupBy("position")
        .agg(F.min("kind").alias("narrowest"), F.max("kind").alias("widest"))
    )
    has_common_type = (col("widest") <= VALUE_TYPES.index("double")) | (
        col("narrowest") == col("widest")
    )
    inferred_type = when(
        has_common_type, get(lit(list(VALUE_TYPES)), "widest")
    ).otherwise("string")
    return with_column_names(type_ranges_df, column_names, "column_name").select(
        (col("position") + 1).alias("column_no"),
        "column_name",
        inferred_type.alias("inferred_type"),
    )
