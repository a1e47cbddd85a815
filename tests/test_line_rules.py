"""Tests that all CSV export jobs parse headers, lines and fields consistently, using synthetic valid and corrupt data."""

import csv
import io
import random

import pytest

from tests.support import read_json, collect_tuples, write_tables
from tillcast.operators.splits import random_folds, random_split
from tillcast.plans import ingest
from tillcast.schema import EXPORT_HEADER
from tillcast.sources.export_files import read_exports
from tillcast.sources.exports import classify_lines
from tillcast.streaming.jobs import stream_csv_ingest

HEADER = ",".join(EXPORT_HEADER)
MEASURES = [float(number) for number in range(1, 201)]
LONG_NAME = "é/" * 150


def make_fields(revenue, city="Paris"):
    return [str(revenue), city, "Nosh", "kiosk", "2020-01-01", *map(str, range(1, 201))]


def make_line(*values):
    return ",".join(make_fields(*values))


def write_export_lines(data_dir, files):
    """Write the ``export_lines`` table from a mapping of file names to (line number, text) pairs."""
    rows = [
        {"file_name": name, "line_no": no, "line_text": text}
        for name in files
        for no, text in files[name]
    ]
    return write_tables(
        data_dir,
        {"export_lines": [row | {"line_id": n} for n, row in enumerate(rows)][::-1]},
        files=2,
    )


def read_output_rows(spark, path, *columns):
    return sorted(collect_tuples(spark.read.parquet(str(path)).select(*columns)))


def test_batch_load_quarantine_rejected_lines_and_stream_are_consistent(
    spark, tmp_path
):
    rejected = {
        3: (HEADER, "bad_number"),
        4: (make_line(2) + "\r", "bad_number"),
        5: ("   ", "too_few_fields"),
        2: ("\ufeff" + make_line(3), "bad_number"),
    }
    other_lines = [
        (1, make_line(4)),
        (6, make_line(5, '"Pa\rris"')),
        (7, ""),
        (8, make_line(6)),
    ]
    lines = [*other_lines, *((no, text) for no, (text, _) in rejected.items())]
    data_dir = write_export_lines(
        tmp_path / "data",
        {LONG_NAME: lines, "blank header": [(1, ""), (2, make_line(7))]},
    )

    loaded_df = ingest.load_restaurant_csv(spark, data_dir, tmp_path).select(
        "revenue", "city"
    )
    assert sorted(collect_tuples(loaded_df)) == [
        (5, "Pa\rris"),
        (6, "Paris"),
        (7, "Paris"),
    ]
    counts = {
        "loaded_rows": 3,
        "rejected_lines": 4,
        "header_lines": 2,
        "empty_lines": 1,
    }
    assert read_json(tmp_path / "load_report.json") == {"columns": 205, **counts}
    quarantine = read_output_rows(
        spark, tmp_path / "quarantine", "file_name", "line_text", "reason"
    )
    assert quarantine == sorted((LONG_NAME, *entry) for entry in rejected.values())

    rejected_df = ingest.rejected_csv_lines(spark, data_dir).select("line_no", "reason")
    assert dict(collect_tuples(rejected_df)) == {
        no: reason for no, (_, reason) in rejected.items()
    }
    streamed_df = stream_csv_ingest(spark, data_dir, tmp_path / "stream")
    assert sorted(collect_tuples(streamed_df)) == [
        ("blank header", 1, 0, 1, 7),
        (LONG_NAME, 2, 4, 2, 11),
    ]
    assert [path.name for path in (tmp_path / "stream" / "progress").iterdir()] == [
        "lines"
    ]


@pytest.mark.parametrize(
    ("odd_line", "revenue_type"),
    [("   ", "string"), (make_line(5, '"Pa\rris"'), "int")],
)
def test_schema_inference_uses_same_parsing_rules(
    spark, tmp_path, odd_line, revenue_type
):
    data_dir = write_export_lines(
        tmp_path, {LONG_NAME: enumerate([HEADER, make_line(1), odd_line], 1)}
    )
    types = dict(
        collect_tuples(ingest.infer_csv_schema(spark, data_dir).drop("column_no"))
    )
    assert [types[name] for name in ("Revenue", "City", "OpenDate", "X200")] == [
        revenue_type,
        "string",
        "date",
        "int",
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    order = random.Random(0).sample(range(206), 206)

    def make_shuffled_line(values):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="").writerow(
            [[*values, "a,note"][n] for n in order]
        )
        return buffer.getvalue()

    def make_city_last_line(values):
        return ",".join([values[0], *values[2:], values[1]])

    rejected_files = {
        "foreign": ([(1, "Name,Age"), (2, ""), (3, make_line(9))], "missing_columns"),
        "padded": (
            [(1, HEADER.replace("City", " City")), (2, make_line(9))],
            "missing_columns",
        ),
        "twice": ([(1, HEADER + ",x7"), (2, make_line(9) + ",1")], "repeated_columns"),
        "no header": ([(2, make_line(9))], "no_single_header"),
        "two headers": (
            [(1, HEADER), (1, HEADER), (2, make_line(9))],
            "no_single_header",
        ),
    }
    bad_number_line = make_shuffled_line(make_fields("n/a"))
    short_line = make_line(3)
    files = {name: lines for name, (lines, _) in rejected_files.items()} | {
        "plain": [(1, HEADER), (2, make_line(1)), (3, make_line(1))],
        "shuffled": enumerate(
            [
                "\ufeff" + make_shuffled_line(EXPORT_HEADER).upper(),
                make_shuffled_line(make_fields(2, 'a,"b"')),
                bad_number_line,
                short_line,
                "",
            ],
            1,
        ),
        "open quote": [
            (1, make_city_last_line(EXPORT_HEADER)),
            (2, make_city_last_line(make_fields(4, '"Up, town'))),
        ],
    }
    imported_df = ingest.import_exports_by_header(
        spark, write_export_lines(tmp_path / "data", files), tmp_path
    )

    accepted = [
        ("open quote", 4, "Up, town"),
        ("plain", 1, "Paris"),
        ("plain", 1, "Paris"),
        ("shuffled", 2, 'a,"b"'),
    ]
    assert sorted(collect_tuples(imported_df)) == [
        (*row, "Nosh", "kiosk", "2020-01-01", MEASURES) for row in accepted
    ]
    quarantined = [
        (name, text, reason)
        for name, (lines, reason) in rejected_files.items()
        for _, text in lines
    ]
    quarantined += [
        ("shuffled", bad_number_line, "bad_number"),
        ("shuffled", short_line, "too_few_fields"),
    ]
    assert read_output_rows(
        spark, tmp_path / "quarantine", "file_name", "line_text", "reason"
    ) == sorted(quarantined)
    expected_report = [
        (name, 0, len(lines), 0) for name, (lines, _) in rejected_files.items()
    ]
    expected_report += [
        ("plain", 2, 0, 1),
        ("shuffled", 1, 2, 2),
        ("open quote", 1, 0, 1),
    ]
    assert read_output_rows(spark, tmp_path / "file_report", "*") == sorted(
        expected_report
    )


def test_files_with_mixed_headers_are_imported_by_column_name(spark, tmp_path):
    export_dir = tmp_path / "my exports"
    export_dir.mkdir()
    (export_dir / "good.csv").write_text("\n".join([HEADER, make_line(1), HEADER]))
    swapped = [
        HEADER.replace("City,Brand", "Brand,City"),
        make_line(2).replace("Paris,Nosh", "Nosh,Paris"),
    ]
    (export_dir / "swapped é%.csv").write_bytes("\r\n".join(swapped).encode())
    (export_dir / "foreign.csv").write_text("Name,Age\nAda,36")
    df = ingest.import_restaurants(spark, export_dir, tmp_path)
    assert sorted(collect_tuples(df.select("revenue", "city", "brand"))) == [
        (1, "Paris", "Nosh"),
        (2, "Paris", "Nosh"),
    ]
    quarantined = [
        ("Ada,36", "missing_columns"),
        ("Name,Age", "missing_columns"),
        (HEADER, "bad_number"),
    ]
    assert (
        read_output_rows(spark, tmp_path / "quarantine", "line_text", "reason")
        == quarantined
    )


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    for part in range(3):
        (export_dir / f"{part}.csv").write_text(
            "\n".join([HEADER, *(make_line(100 * part + n) for n in range(100, 200))])
        )
    return export_dir


def test_multi_block_read_preserves_line_order_and_one_header_per_file(spark, exports):
    lines = sorted(
        collect_tuples(
            read_exports(spark, exports, block_bytes=10_000).lines.drop("file_name")
        )
    )
    expected = [
        text
        for path in sorted(exports.iterdir())
        for text in path.read_text().splitlines()
    ]
    assert [(text, is_header) for _, text, is_header in lines] == [
        (text, text == HEADER) for text in expected
    ]
    assert len({record_id for record_id, *_ in lines}) == len(expected)


def test_split_and_fold_assignments_are_independent_of_partitioning(
    spark, exports, tmp_path
):
    def get_assignments(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.files.minPartitionNum", num_partitions)
        session.conf.set("spark.sql.files.openCostInBytes", 1)
        df = ingest.import_restaurants(
            session, exports, tmp_path / str(num_partitions)
        ).select("record_id", "revenue")
        return sorted(
            collect_tuples(random_folds(random_split(df, "record_id"), "record_id"))
        )

    assert get_assignments(2) == get_assignments(7)


def test_each_line_is_scanned_matched_and_parsed_once(spark, exports):
    session = spark.newSession()
    session.conf.set("spark.sql.debug.maxToStringFields", 1_000)
    df = classify_lines(read_exports(session, exports).lines).select(
        "outcome", "record.*", "fault.*"
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert [
        plan.count(fragment) for fragment in ("FileScan text", "{199}+", "from_csv(")
    ] == [1, 1, 1]
