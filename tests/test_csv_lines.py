"""Fuzz CSV validation and parsing against a character-by-character reference parser. All lines are synthetic."""

import random
import re

from tests.support import assert_same_rows, collect_tuples
from tillcast.sources.exports import rejected_lines, classify_lines
from tillcast.sources.tables import create_local_dataframe

TEXT_PIECES = [
    '"',
    '"',
    '""',
    ",",
    " ",
    "\t",
    "\r",
    "\\",
    "#",
    "'",
    "a",
    "é",
    "🍔",
    chr(0x2028),
    "\x85",
    "null",
]
NUMBERS = ["", '""', "7", "-0.5", '"+3."', ".5e-3", "NaN", '"NaN"', "007"] * 4
NUMBERS += [" 7", "7 ", "-NaN", "1_0", '"7"7', "٧"]


def split_fields(line):
    """Split a CSV line into fields. A field with text after its closing quote is ambiguous and returned as ``...``."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state != "quoted" and char == ",":
            fields.append("")
            state = "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "broken" or (state == "closed" and char != '"'):
            fields[-1], state = ..., "broken"
        else:
            fields[-1] += char
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return fields


def is_number(field):
    return field is not ... and re.fullmatch(
        r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)?", field
    )


def random_line(rng):
    def random_text():
        content = "".join(rng.choices(TEXT_PIECES, k=rng.randint(0, 4)))
        return rng.choice([content, '"' + content.replace('"', '""') + '"'])

    return ",".join(
        [
            rng.choice(NUMBERS),
            random_text(),
            random_text(),
            random_text(),
            random_text(),
            *["1"] * 199,
            rng.choice(NUMBERS),
        ]
    )


def test_classification_and_parsing_match_reference_on_random_lines(spark):
    rng = random.Random(9)
    lines = [random_line(rng) for _ in range(3000)]
    rows = [(line_no, line, False) for line_no, line in enumerate(lines)]
    lines_df = create_local_dataframe(
        spark, rows, "number int, line_text string, is_header boolean"
    )
    accepted_df = (
        classify_lines(lines_df)
        .filter("outcome = 'accepted'")
        .select("number", "record.*")
    )
    records = {
        line_no: values
        for line_no, *values in collect_tuples(
            accepted_df.select(*accepted_df.columns[:7], "x200")
        )
    }

    expected_rejected = []
    for line_no, fields in enumerate(map(split_fields, lines)):
        if len(fields) != 205 or not all(map(is_number, [fields[0], *fields[5:]])):
            expected_rejected.append((line_no, len(fields)))
            continue
        record = records.pop(line_no)
        revenue, x1, x200 = (
            float(fields[i]) if fields[i] else None for i in (0, 5, 204)
        )
        text_fields = (
            parsed if field is ... else field or None
            for field, parsed in zip(fields[1:5], record[1:5])
        )
        assert repr(record) == repr([revenue, *text_fields, x1, x200]), lines[line_no][
            :60
        ]

    assert records == {}
    assert 500 < len(expected_rejected) < 2500
    assert_same_rows(
        collect_tuples(rejected_lines(lines_df).select("number", "field_count")),
        expected_rejected,
    )
