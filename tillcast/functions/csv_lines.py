"""Parsing and validation of raw CSV lines.

Fields are comma-separated and may be enclosed in double quotes. Embedded quotes are escaped by doubling, and an
unterminated quote ends at the end of the line. Spark's CSV parser reads the fields, but it accepts numbers that
the export format forbids (such as ``12d`` or ``Inf``), so each line is first validated against a single regex.
"""

from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from tillcast.functions.dates import parse_strict_date
from tillcast.functions.numbers import as_column

CSV_OPTIONS = {"quote": '"', "escape": '"'}

# Ordered from narrowest to widest; each numeric type accepts all values of the preceding types.
VALUE_TYPES = ("int", "bigint", "double", "date", "string")

_MAX_SAFE_INT_DIGITS = 9
_SMALL_COUNTS = [str(count) for count in range(100)]

# All quantifiers are possessive, so matching takes linear time and little stack space on any line.
_NUMBER = r"(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN)"
_NUMBER_FIELD = rf'(?:{_NUMBER}|"{_NUMBER}?+(?:"|\z))?+'
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_ANY_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,]*+'


def _numeric_field_mask(schema: StructType) -> list[bool]:
    return [isinstance(field.dataType, DoubleType) for field in schema]


def matches_schema(line: Column | str, schema: StructType) -> Column:
    """Check that a line has the schema's field count and that each numeric field is empty, NaN or a decimal number."""
    *leading_patterns, last_pattern = (
        _NUMBER_FIELD if is_numeric else _ANY_FIELD
        for is_numeric in _numeric_field_mask(schema)
    )
    # Most fields are plain digits, which are valid in any column, so trying them first nearly halves the match time.
    prefix_pattern = "".join(
        rf"(?>\d++,|{pattern},){{{len(list(group))}}}+"
        for pattern, group in groupby(leading_patterns)
    )
    return as_column(line).rlike(rf"\A{prefix_pattern}{last_pattern}\z")


def split_raw_fields(line: Column | str) -> Column:
    """Split a line into raw fields, preserving quotes. A trailing comma adds an empty field."""
    regex_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_ANY_FIELD})"), 1
    )
    return when(as_column(line).contains('"'), regex_fields).otherwise(split(line, ","))


def unquote_field(field: Column | str) -> Column:
    """Unquote and unescape a raw field. A field with text after its closing quote is returned unchanged."""
    field = as_column(field)
    quoted_pattern = rf'\A"({_QUOTED_TEXT})"?+\z'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(quoted_pattern), unescaped
    ).otherwise(field)


def parse_header(header: Column | str) -> Column:
    """Parse a header line into column names, stripping any leading byte order mark (BOM)."""
    return transform(
        split_raw_fields(regexp_replace(header, r"\A\x{FEFF}", "")),
        lambda field: unquote_field(field),
    )


def reorder_fields(fields: Column | str, indexes: Column) -> Column:
    """Join the raw fields at ``indexes`` into a line. Unterminated quotes are closed, as they may no longer be last."""

    def close_quote(field: Column) -> Column:
        is_unterminated = field.startswith('"') & field.rlike(rf'\A"{_QUOTED_TEXT}\z')
        return when(is_unterminated, concat(field, lit('"'))).otherwise(field)

    return array_join(
        transform(indexes, lambda index: close_quote(get(fields, index))), ","
    )


def first_invalid_numeric_column(fields: Column | str, schema: StructType) -> Column:
    """Return the name of the first numeric column with an invalid raw value, or null if there is none."""
    non_numeric_indexes = [
        index
        for index, is_numeric in enumerate(_numeric_field_mask(schema))
        if not is_numeric
    ]
    invalid_mask = transform(
        fields,
        lambda field, index: ~index.isin(non_numeric_indexes)
        & ~field.rlike(rf"\A{_NUMBER_FIELD}\z"),
    )
    return get(
        split(lit(",".join(schema.names)), ","),
        array_position(invalid_mask, True).cast("int") - 1,
    )


def _fits_bits(value: Column, bits: int) -> Column:
    return value.between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)


def infer_type_index(text: Column | str) -> Column:
    """Return the index in ``VALUE_TYPES`` of the narrowest type that fits an untrimmed string."""
    text = as_column(text)
    # Looking up common values is much faster than a regex, and a range check is much faster than a failing cast.
    integer_value = text.try_cast("decimal(38,0)")
    integer_type_index = (
        when(
            (octet_length(text) <= _MAX_SAFE_INT_DIGITS)
            | _fits_bits(integer_value, 32),
            VALUE_TYPES.index("int"),
        )
        .when(_fits_bits(integer_value, 64), VALUE_TYPES.index("bigint"))
        .otherwise(VALUE_TYPES.index("double"))
    )
    return (
        when(text.isin(_SMALL_COUNTS), VALUE_TYPES.index("int"))
        .when(text.rlike(r"\A[+-]?+\d++\z"), integer_type_index)
        .when(text.rlike(rf"\A{_NUMBER}\z"), VALUE_TYPES.index("double"))
        .when(parse_strict_date(text).isNotNull(), VALUE_TYPES.index("date"))
        .otherwise(VALUE_TYPES.index("string"))
    )
