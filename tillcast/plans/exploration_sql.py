"""DuckDB SQL equivalent of the report in ``tillcast.plans.exploration``."""

from tillcast.plans.openings_sql import REVENUE_BY_YEAR
from tillcast.plans.shared_sql import RANKING_CTE, finite_or_null, unpivot_subquery

SUMMARY_METRICS = f"""
WITH {RANKING_CTE}
SELECT 'revenue' AS section, unnest(['mean', 'std', 'min', 'max']) AS item, count(*) AS row_count,
       unnest([avg(revenue), stddev_samp(revenue), min(revenue), max(revenue)]) AS figure
FROM restaurants WHERE isfinite(revenue)
UNION ALL
SELECT dimension, category, count(*), avg({finite_or_null("revenue")})
FROM {unpivot_subquery("restaurants", "revenue")} GROUP BY dimension, category
UNION ALL
SELECT 'open_year', CAST(open_year AS VARCHAR), row_count, avg_revenue FROM ({REVENUE_BY_YEAR})
UNION ALL
SELECT 'correlation', feature, pair_count, correlation FROM ranking WHERE feature_rank <= 20
"""
