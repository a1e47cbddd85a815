"""Read raw CSV exports, or exports restored from an archive table, as lines with unique record IDs."""

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    floor,
    greatest,
    left,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    when,
)

from tillcast.operators.lookups import join_lookup
from tillcast.operators.ranking import with_running_total
from tillcast.operators.staging import stage
from tillcast.session import run_concurrently, clone_session
from tillcast.sources.folders import Folder

# A fixed block size keeps record IDs deterministic across clusters.
_BLOCK_BYTES = 64 * 1024 * 1024
# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33
_OPEN_FILES = 4
# Table of each export's file name and header. Its presence identifies a restored folder.
_MANIFEST = "restored_exports"
_BYTE_ORDER_MARK = "\ufeff"


class Exports(NamedTuple):
    """Lines with ``file_name`` and a unique ``record_id``, plus each file's ``header`` (null unless exactly one)."""

    lines: DataFrame
    headers: DataFrame


def _file_id() -> Column:
    return md5("file_name").alias("file_id")


def restore_archived_files(
    archive_df: DataFrame, target: Folder, lines_per_part: int = 100_000
) -> str:
    """Restore an archive table to CSV files and return the target folder's path.

    Each export is split into numbered parts so that large files are written in parallel. Part 0 is the header, and
    concatenating the parts in order reproduces the original file. Each export's folder is named by a hash because
    not every file name is path-safe.
    """
    is_header = col("line_no") == 1
    line_text = col("line_text")
    part = when(is_header, 0).otherwise(
        floor(greatest("line_no", lit(0)) / lines_per_part) + 1
    )
    is_first = (
        row_number().over(
            Window.partitionBy("file_id", "part").orderBy("line_no", "line_id")
        )
        == 1
    )
    # Readers strip a file's leading BOM, so prepend a second one when a part's first line starts with a BOM.
    escaped = when(
        is_first & line_text.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), line_text),
    )
    parts_df = (
        archive_df.select("*", _file_id(), part.alias("part"))
        .withColumn("text", escaped.otherwise(line_text))
        .sortWithinPartitions("file_id", "part", "line_no", "line_id")
        .select("file_id", "part", "text")
    )
    headers_df = (
        archive_df.filter(is_header)
        .groupBy("file_name")
        .agg(when(count("*") == 1, F.max(line_text)).alias("header"))
    )
    manifest_df = (
        archive_df.select("file_name").distinct().join(headers_df, "file_name", "left")
    )
    write_tasks = [
        lambda: parts_df.write.partitionBy("file_id", "part").text(
            (target / "files").path
        ),
        lambda: target.write_table(_MANIFEST, manifest_df),
    ]
    run_concurrently(target.spark, write_tasks)
    return target.path


def read_exports(
    spark: SparkSession, input_dir: str, block_bytes: int = _BLOCK_BYTES
) -> Exports:
    """Read exports from a file, a folder, or the output of ``restore_archived_files``.

    Raw lines end with LF or CRLF, and restored lines with LF only. Any other carriage return is treated as field
    data. Record IDs depend only on the file path order and each line's position within its file.
    """
    folder = Folder(_create_block_session(spark, block_bytes), str(input_dir))
    if (folder / _MANIFEST).exists():
        manifest_df = folder.read_table(_MANIFEST)
        parts_df = _list_files(folder / "files", block_bytes).withColumns(
            {
                "file_id": regexp_extract("path", r"file_id=(\w+)/[^/]+/[^/]+$", 1),
                "is_header": col("path").rlike(r"/part=0/[^/]+$"),
            }
        )
        files_df = parts_df.join(manifest_df.select(_file_id(), "file_name"), "file_id")
        return Exports(
            _assign_record_ids(
                _read_block_lines(folder / "files"), files_df, folder, block_bytes
            ),
            manifest_df,
        )

    line_text = col("line_text")
    lines_df = _read_block_lines(folder).withColumns(
        {
            "file_name": col("path"),
            "line_text": when(
                line_text.endswith("\r"), left(line_text, length(line_text) - 1)
            ).otherwise(line_text),
            "is_header": (col("block_start") == 0) & (col("place") == 0),
        }
    )

    def take_first_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.slice(0, 1) for batch in islice(batches, 1))

    # Each task stops after its first batch, so extracting the headers avoids a full scan.
    headers_df = (
        lines_df.mapInArrow(take_first_row, lines_df.schema)
        .filter("is_header")
        .select("file_name", line_text.alias("header"))
    )
    return Exports(
        _assign_record_ids(
            lines_df, _list_files(folder, block_bytes), folder, block_bytes
        ),
        headers_df,
    )


def _create_block_session(spark: SparkSession, block_bytes: int) -> SparkSession:
    """Create a session that reads exactly one file block per partition."""
    session = clone_session(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", block_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    # When partitioning output by outcome, keep one writer open per outcome so that tasks need not sort their input.
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES)
    return session


def _read_block_lines(folder: Folder) -> DataFrame:
    """Read each line with its file ``path``, block offset and row index within the block (``place``)."""
    return folder.spark.read.text(
        folder.path, lineSep="\n", recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1).alias("place"),
        col("value").alias("line_text"),
    )


def _list_files(folder: Folder, block_bytes: int) -> DataFrame:
    """List each file's ``path``, ``length``, number of ``blocks`` and ``first_block`` index without opening it."""
    files_df = folder.spark.read.load(
        folder.path, "binaryFile", recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("path"),
        "length",
        ceil(col("length") / block_bytes).alias("blocks"),
    )
    cumulative_df = with_running_total(files_df, "blocks", ["path"], [], "end")
    return cumulative_df.selectExpr(*files_df.columns, "end - blocks AS first_block")


def _assign_record_ids(
    lines_df: DataFrame, files_df: DataFrame, folder: Folder, block_bytes: int
) -> DataFrame:
    record_id_expr = f"shiftleft(first_block + block_start DIV {block_bytes}, {_ROW_BITS}) + place AS record_id"
    staged_files = stage(files_df)
    num_blocks, max_file_bytes = staged_files.frame.agg(
        F.sum("blocks"), F.max("length")
    ).first()
    # Spark sorts blocks by size and coalesces equal numbers of adjacent blocks, so one task gets all the largest.
    # Use enough partitions that even this task reads about one full block. Sizing by total bytes would cause skew.
    num_partitions = (
        math.ceil(num_blocks * min(max_file_bytes / block_bytes, 1))
        if num_blocks
        else 1
    )
    # Row indexes are already assigned, so small files can now share a partition. Coalesce before the join, or each
    # task would set up the join against the full file listing once per file.
    coalesced_df = lines_df.coalesce(
        max(folder.spark.sparkContext.defaultParallelism, num_partitions)
    )
    return join_lookup(coalesced_df, staged_files, ["path"]).selectExpr(
        record_id_expr, "file_name", "line_text", "is_header"
    )
