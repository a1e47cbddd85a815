"""DuckDB SQL equivalents of the jobs in ``tillcast.plans.quality``."""

from tillcast.plans.shared_sql import MEASURE_LIST, SPLIT_EXPR, parse_iso_date
from tillcast.schema import DATA_COLUMNS

_DATA_COLUMN_LIST = ", ".join(DATA_COLUMNS)

_MISSING_VALUES_CTE = f"""
gaps AS (
    SELECT column_name, CAST(column_no AS INT) AS column_no,
           CASE WHEN column_no BETWEEN 2 AND 5 THEN 'string' ELSE 'double' END AS data_type,
           count(record_id) AS row_count, count(record_id) - count(value) AS null_count,
           count(*) FILTER (isnan(value)) AS nan_count, count(*) FILTER (isinf(value)) AS infinite_count
    FROM (SELECT unnest({list(DATA_COLUMNS)}) AS column_name, unnest(range(1, 206)) AS column_no)
    LEFT JOIN (
        SELECT record_id, unnest(range(1, 206)) AS column_no,
               unnest([revenue, len(city), len(brand), len(service_type), len(open_date), {MEASURE_LIST}]) AS value
        FROM restaurants
    ) USING (column_no)
    GROUP BY column_name, column_no
)"""

FIRST_RECORDS = """
SELECT record_id, revenue, city, brand, service_type, open_date, x1, x2, x3, count(*) OVER () AS total_rows
FROM restaurants ORDER BY record_id LIMIT 5
"""

MISSING_VALUE_COUNTS = f"WITH {_MISSING_VALUES_CTE} SELECT * FROM gaps"

QUALITY_REPORT = f"""
WITH {_MISSING_VALUES_CTE},
shape AS (
    SELECT (SELECT count(*) FROM restaurants) AS total,
           (SELECT count(*) FROM (SELECT DISTINCT {_DATA_COLUMN_LIST} FROM restaurants)) AS different
)
SELECT unnest(['rows', 'columns', 'distinct_rows', 'duplicate_rows']) AS measure, '*' AS column_name,
       unnest([total, 205, different, total - different]) AS amount
FROM shape
UNION ALL SELECT 'missing', column_name, null_count FROM gaps WHERE null_count > 0
UNION ALL SELECT 'nan', column_name, nan_count FROM gaps WHERE nan_count > 0
"""

DUPLICATE_GROUPS = f"""
SELECT min(record_id) AS first_record_id, max(record_id) AS last_record_id, count(*) AS copies, city, brand
FROM restaurants GROUP BY {_DATA_COLUMN_LIST} HAVING count(*) > 1
"""

UNUSABLE_RECORDS = f"""
WITH flagged AS (
    SELECT record_id, revenue, open_date,
           list_transform([{MEASURE_LIST}], lambda v: v IS NULL OR NOT isfinite(v)) AS is_bad
    FROM restaurants
)
SELECT record_id, {SPLIT_EXPR} AS side, revenue IS NULL OR NOT isfinite(revenue) AS bad_revenue,
       {parse_iso_date("open_date")} IS NULL AS bad_date,
       CAST(len(list_filter(is_bad, lambda bad: bad)) AS INT) AS bad_features,
       'x' || list_position(is_bad, true) AS first_bad_feature
FROM flagged WHERE bad_revenue OR bad_date OR bad_features > 0
"""
