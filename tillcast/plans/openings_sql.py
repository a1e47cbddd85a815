"""DuckDB SQL equivalents of the jobs in ``tillcast.plans.openings``."""

from tillcast.plans.shared_sql import bin_index, date_features_subquery, finite_or_null

_DATE_FEATURES_SUBQUERY = date_features_subquery("restaurants")

DATE_FEATURES = f"SELECT record_id, opened_on, open_year, open_month, days_open FROM {_DATE_FEATURES_SUBQUERY}"

REVENUE_BY_YEAR = f"""
SELECT open_year, count(*) AS row_count, avg({finite_or_null("revenue")}) AS avg_revenue FROM {_DATE_FEATURES_SUBQUERY} GROUP BY open_year
"""

AGE_GRID = f"""
WITH points AS (
    SELECT days_open, revenue, min(days_open) OVER () AS x_lo, max(days_open) OVER () AS x_hi,
           min(revenue) OVER () AS y_lo, max(revenue) OVER () AS y_hi
    FROM {_DATE_FEATURES_SUBQUERY} WHERE isfinite(revenue) AND days_open IS NOT NULL
)
SELECT {bin_index("days_open", "x_lo", "x_hi")} AS days_bin, {bin_index("revenue", "y_lo", "y_hi")} AS revenue_bin,
       count(*) AS row_count, avg(days_open) AS avg_days_open, avg(revenue) AS avg_revenue
FROM points GROUP BY days_bin, revenue_bin
"""
