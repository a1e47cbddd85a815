"""Tests for loading CSV exports into a typed table and quarantining malformed lines. All data is synthetic."""

import csv
import gzip
import math

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    read_json,
    run_sql,
    collect_tuples,
    write_tables,
)
from tillcast.plans import ingest, ingest_sql, quality
from tillcast.schema import DATA_COLUMNS, EXPORT_HEADER
from tillcast.sources.export_files import read_exports, restore_archived_files
from tillcast.sources.exports import infer_column_types
from tillcast.sources.folders import Folder
from tillcast.sources.tables import read_table

HEADER = ",".join(EXPORT_HEADER)


def test_import_round_trips_rows_across_csv_formats(spark, tmp_path):
    rows = [
        row
        for row in odd_tables.restaurants(count=60)
        if not {math.inf, -math.inf} & set(row.values())
    ]
    plain, quoted = (
        [odd_tables.csv_line(row, quoting) for row in rows]
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    )
    export_dir = tmp_path / "exports"
    (export_dir / "older").mkdir(parents=True)
    (export_dir / "unix.csv").write_bytes("\n".join([HEADER, *plain[:30]]).encode())
    (export_dir / "windows.csv").write_bytes(
        "\r\n".join([HEADER, "", *quoted[30:60], ""]).encode("utf-8-sig")
    )
    (export_dir / "older" / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join([HEADER, *plain[60:]]).encode())
    )

    df = ingest.import_restaurants(spark, export_dir, tmp_path / "data")
    expected = [
        tuple(None if row[name] == "" else row[name] for name in DATA_COLUMNS)
        for row in rows
    ]
    assert_same_rows(collect_tuples(df.drop("record_id")), expected)
    assert df.select("record_id").distinct().count() == len(rows)
    assert read_json(tmp_path / "data" / "load_report.json") == {
        "columns": 206,
        "loaded_rows": len(rows),
        "rejected_lines": 0,
        "header_lines": 3,
        "empty_lines": 1,
    }


def test_import_fails_without_valid_header(spark, tmp_path):
    invalid_header = HEADER.replace("City", "Town")
    (tmp_path / "export.csv").write_text(
        f"{invalid_header}\n{odd_tables.csv_line(odd_tables.make_restaurant(1))}"
    )
    with pytest.raises(ValueError, match="header"):
        ingest.import_restaurants(spark, tmp_path / "export.csv", tmp_path / "data")


def test_large_export_is_restored_as_ordered_part_files(spark, tmp_path):
    lines = [f"line {index}" for index in range(40)]
    data_dir = write_tables(
        tmp_path / "data",
        {"export_lines": odd_tables.make_export_lines({"long.csv": lines})[::-1]},
        files=3,
    )
    restore_archived_files(
        read_table(spark, data_dir, "export_lines"),
        Folder(spark, str(tmp_path)),
        lines_per_part=16,
    )
    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("files/**/part-*"))
    ]
    assert list(map(len, parts)) == [1, 14, 16, 10]
    assert [line for part in parts for line in part] == [HEADER, *lines]


def test_every_line_is_accounted_for(spark, odd_dir, tmp_path):
    ingest.load_restaurant_csv(spark, odd_dir, tmp_path)
    text_by_id = {
        line["line_id"]: line["line_text"] for line in odd_tables.export_lines()
    }
    rejected = run_sql(ingest_sql.REJECTED_LINES, odd_dir).to_pylist()
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "line_text", "reason"
    )
    assert_same_rows(
        collect_tuples(quarantine_df),
        [(text_by_id[line["line_id"]], line["reason"]) for line in rejected],
    )

    report = read_json(tmp_path / "load_report.json")
    assert report.pop("columns") == 205
    assert sum(report.values()) == len(text_by_id)
    assert (
        list(read_json(tmp_path / "schema.json").items())
        == spark.read.parquet(str(tmp_path / "records")).dtypes
    )


def test_single_incompatible_value_widens_inferred_type(spark, tmp_path):
    columns = [
        ("int", "7", "-2147483648", "+0002147483647"),
        ("bigint", "7", "2147483648", ""),
        ("double", "7", "9223372036854775808", ""),
        ("double", "7", "1e3", "NaN"),
        ("double", "7", "9" * 50, ""),
        ("date", "2020-02-29", '""', '"1970-01-01"'),
        ("string", "2020-02-29", "2019-02-29", ""),
        ("string", "2020-02-29", "7", ""),
        ("string", "7", " 7", ""),
        ("string", "7", "Infinity", ""),
        ("string", "", '""', ""),
    ]
    expected, *lines = zip(*columns)
    names = [f"c.{index}" for index in range(len(columns))]
    (tmp_path / "sample.csv").write_text(
        "\n".join(",".join(fields) for fields in [names, *lines])
    )
    types = infer_column_types(*read_exports(spark, tmp_path))
    assert sorted(collect_tuples(types)) == list(zip(range(1, 12), names, expected))


def test_working_table_reloads_without_source_data(spark, odd_dir, tmp_path):
    expected = collect_tuples(
        ingest.get_or_create_working_table(spark, odd_dir, tmp_path)
    )
    assert_same_rows(
        collect_tuples(
            ingest.get_or_create_working_table(
                spark.newSession(), tmp_path / "gone", tmp_path
            )
        ),
        expected,
    )


def test_working_table_is_rebuilt_after_failed_build(spark, tmp_path, monkeypatch):
    lines = odd_tables.export_lines()
    work_dir = tmp_path / "work"
    data_dir = write_tables(tmp_path / "data", {"export_lines": lines[:50]})
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "mark_finished")
        ingest.reload_after_restart(spark, data_dir, work_dir)

    write_tables(data_dir, {"export_lines": lines[50:]})
    by_month = ingest.reload_after_restart(spark, data_dir, work_dir)
    assert_matches_sql(by_month, ingest_sql.RECORDS_BY_MONTH_OPENED, data_dir)


def test_every_record_is_either_complete_or_unusable(spark, odd_dir, tmp_path):
    unusable_df = quality.unusable_records(spark, odd_dir, tmp_path).select("record_id")
    complete_df = spark.read.parquet(str(tmp_path / "complete_records")).select(
        "record_id"
    )
    assert sorted(collect_tuples(unusable_df.union(complete_df))) == sorted(
        (row["record_id"],) for row in odd_tables.restaurants()
    )


def test_file_listing_is_broadcast_joined_after_coalesce(spark, tmp_path):
    for index in range(20):
        (tmp_path / f"{index:02}.csv").write_text(f"header\n{index}")
    lines_df = read_exports(spark, tmp_path).lines.select("record_id", "line_text")
    plan = executed_plan(lines_df)
    assert (
        plan.index("BroadcastHashJoin")
        < plan.index("Coalesce")
        < plan.index("FileScan text")
    )
    texts = [text for _, text in sorted(collect_tuples(lines_df))]
    assert texts == [text for index in range(20) for text in ("header", str(index))]


def test_large_files_are_spread_across_partitions(spark, tmp_path):
    sizes = [90] * 4 + [1] * 4 * spark.sparkContext.defaultParallelism
    for index, size in enumerate(sizes):
        (tmp_path / f"{index}.csv").write_text("123456789\n" * size)
    lines_df = read_exports(spark, tmp_path, block_bytes=1000).lines
    partition_sizes = [
        count
        for _, count in collect_tuples(lines_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == sum(sizes) and max(partition_sizes) <= 2 * max(sizes)
