"""DuckDB SQL equivalents of the jobs in ``tillcast.plans.ingest``."""

from tillcast.plans.shared_sql import (
    date_features_subquery,
    finite_or_null,
    parse_iso_date,
)
from tillcast.schema import EXPORT_HEADER

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN"
_FIELD_PATTERN = ',("(?:[^"]|"")*"?[^,]*|[^,]*)'
_QUOTED_PATTERN = '^"((?:[^"]|"")*)"?$'
_UNQUOTE_EXPR = f"""CASE WHEN regexp_matches(raw, '{_QUOTED_PATTERN}')
    THEN replace(regexp_extract(raw, '{_QUOTED_PATTERN}', 1), '""', '"') ELSE raw END"""

VALIDATED_LINES_CTE = f"""
data_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, '{_FIELD_PATTERN}', 1), lambda raw: nullif({_UNQUOTE_EXPR}, '')
    ) AS fields
    FROM export_lines WHERE line_no <> 1 AND line_text <> ''
),
checked AS (
    SELECT *, CAST(len(fields) AS INT) AS field_count,
           list_position(list_transform(
               fields, lambda field, place: place NOT BETWEEN 2 AND 5 AND NOT regexp_full_match(field, '{_NUMBER_PATTERN}')
           ), true) AS bad_place,
           CASE WHEN field_count < 205 THEN 'too_few_fields' WHEN field_count > 205 THEN 'too_many_fields'
                WHEN bad_place IS NOT NULL THEN 'bad_number' END AS reason
    FROM data_lines
),
records AS (
    SELECT file_name, TRY_CAST(fields[1] AS DOUBLE) AS revenue, fields[2] AS city, fields[3] AS brand,
           fields[4] AS service_type, fields[5] AS open_date, TRY_CAST(fields[6:] AS DOUBLE[]) AS features
    FROM checked WHERE reason IS NULL
)"""

LOADED_RECORDS = f"WITH {VALIDATED_LINES_CTE} SELECT * EXCLUDE (file_name) FROM records"

REJECTED_LINES = f"""
WITH {VALIDATED_LINES_CTE}
SELECT line_id, file_name, line_no, field_count, reason,
       CASE WHEN reason <> 'bad_number' THEN NULL WHEN bad_place = 1 THEN 'revenue'
            ELSE 'x' || (bad_place - 5) END AS bad_column
FROM checked WHERE reason IS NOT NULL
"""

INFERRED_TYPES = f"""
WITH {VALIDATED_LINES_CTE},
header AS (
    SELECT unnest(names) AS column_name, CAST(generate_subscripts(names, 1) AS INT) AS column_no
    FROM (
        SELECT coalesce(string_split(replace(min(line_text), '"', ''), ','), {list(EXPORT_HEADER)}) AS names
        FROM export_lines WHERE line_no = 1
    )
),
seen AS (SELECT unnest(fields) AS value, generate_subscripts(fields, 1) AS column_no FROM data_lines)
SELECT column_no, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INT) IS NOT NULL)
                THEN 'int'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '{_NUMBER_PATTERN}')) THEN 'double'
            WHEN bool_and({parse_iso_date("value")} IS NOT NULL) THEN 'date'
            ELSE 'string' END AS inferred_type
FROM header LEFT JOIN (SELECT * FROM seen WHERE value IS NOT NULL) USING (column_no)
GROUP BY column_no, column_name
"""

RECORDS_BY_MONTH_OPENED = f"""
WITH {VALIDATED_LINES_CTE}
SELECT open_year, open_month, count(*) AS row_count, min(days_open) AS min_days_open,
       max(days_open) AS max_days_open, avg({finite_or_null("revenue")}) AS avg_revenue
FROM {date_features_subquery("records")}
GROUP BY open_year, open_month
"""
