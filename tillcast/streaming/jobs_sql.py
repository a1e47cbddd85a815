"""DuckDB batch queries that match the results of ``tillcast.streaming.jobs`` once all input is processed."""

from tillcast.plans.categories_sql import CATEGORY_PROFILES
from tillcast.plans.forecasts_sql import RESIDUALS_CTE
from tillcast.plans.ingest_sql import VALIDATED_LINES_CTE
from tillcast.plans.shared_sql import finite_or_null

CURRENT_PROFILES = CATEGORY_PROFILES

LINES_PER_FILE = f"""
WITH {VALIDATED_LINES_CTE},
tallies AS (
    SELECT file_name, count(field_count) - count(reason) AS accepted_rows, count(reason) AS rejected_rows,
           count(*) - count(field_count) AS skipped_rows
    FROM export_lines LEFT JOIN checked USING (line_id, file_name) GROUP BY file_name
),
takings AS (SELECT file_name, sum({finite_or_null("revenue")}) AS total_revenue FROM records GROUP BY file_name)
SELECT * FROM tallies LEFT JOIN takings USING (file_name)
"""

DAILY_ERRORS = f"""
WITH {RESIDUALS_CTE}
SELECT model_name, CAST(booked_at AS DATE) AS booked_day, count(*) AS row_count,
       sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae, avg(residual) AS mean_residual
FROM (SELECT DISTINCT * FROM compared) GROUP BY model_name, booked_day
"""
