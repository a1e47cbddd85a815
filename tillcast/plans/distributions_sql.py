"""DuckDB SQL equivalents of the exact (non-approximate) results in ``tillcast.plans.distributions``."""

from tillcast.plans.shared_sql import (
    CELLS_CTE,
    bin_index,
    date_features_subquery,
    unpivot_subquery,
)
from tillcast.schema import MEASURES

_DESCRIBED_COLUMNS = ["revenue", *MEASURES, "open_year", "open_month", "days_open"]

_FENCES_CTE = f"""
grouped AS (
    SELECT * FROM {unpivot_subquery("restaurants", "record_id, revenue")} WHERE category IS NOT NULL
    UNION ALL SELECT 'all', '*', record_id, revenue FROM restaurants
),
boxes AS (
    SELECT dimension, category, count(*) AS value_count, quantile_cont(revenue, 0.25) AS q1,
           quantile_cont(revenue, 0.5) AS median, quantile_cont(revenue, 0.75) AS q3
    FROM grouped WHERE isfinite(revenue) GROUP BY dimension, category
),
fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM grouped JOIN boxes USING (dimension, category) WHERE isfinite(revenue)
)"""

REVENUE_MOMENTS = """
WITH centred AS (SELECT revenue, revenue - avg(revenue) OVER () AS d FROM restaurants WHERE isfinite(revenue))
SELECT count(*) AS value_count, avg(revenue) AS avg_revenue, stddev_samp(revenue) AS std_revenue,
       min(revenue) AS min_revenue, max(revenue) AS max_revenue,
       CASE WHEN min(revenue) < max(revenue) THEN avg(pow(d, 3)) / pow(avg(d * d), 1.5) END AS skewness,
       CASE WHEN min(revenue) < max(revenue) THEN avg(pow(d, 4)) / pow(avg(d * d), 2) - 3 END AS kurtosis
FROM centred
"""

COLUMN_DESCRIPTIONS = f"""
WITH cells AS (
    SELECT unnest({_DESCRIBED_COLUMNS}) AS column_name, unnest([{", ".join(_DESCRIBED_COLUMNS)}]) AS value
    FROM {date_features_subquery("restaurants")}
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT unnest({_DESCRIBED_COLUMNS}) AS column_name)
LEFT JOIN (SELECT * FROM cells WHERE isfinite(value)) USING (column_name)
GROUP BY column_name
"""

FEATURE_QUARTILES = f"""
WITH {CELLS_CTE},
lined_up AS (
    SELECT feature, count(value) AS n, list(value ORDER BY value) AS sorted
    FROM features LEFT JOIN cells USING (feature) GROUP BY feature
)
SELECT feature, n AS value_count, sorted[1] AS min_value, sorted[(n - 1) // 4 + 1] AS q1,
       sorted[(n - 1) // 2 + 1] AS median, sorted[3 * (n - 1) // 4 + 1] AS q3, sorted[-1] AS max_value
FROM lined_up
"""

REVENUE_HISTOGRAM = f"""
WITH revenues AS (SELECT revenue FROM restaurants WHERE isfinite(revenue)),
span AS (SELECT min(revenue) AS lo, max(revenue) AS hi FROM revenues HAVING count(*) > 0),
bins AS (SELECT lo, hi, CAST(unnest(range(CASE WHEN hi > lo THEN 40 ELSE 1 END)) AS INT) AS bin FROM span)
SELECT bin, lo + bin * (hi - lo) / 40 AS bin_low, lo + (bin + 1) * (hi - lo) / 40 AS bin_high,
       count(revenue) AS row_count
FROM bins LEFT JOIN revenues ON bin = {bin_index("revenue", "lo", "hi")}
GROUP BY bin, lo, hi
"""

FEATURE_HISTOGRAMS = f"""
WITH {CELLS_CTE},
spans AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM cells GROUP BY feature),
bins AS (SELECT *, CAST(unnest(range(CASE WHEN hi > lo THEN 40 ELSE 1 END)) AS INT) AS bin FROM spans),
binned AS (SELECT feature, value, {bin_index("value", "lo", "hi")} AS bin FROM cells JOIN spans USING (feature))
SELECT feature, bin, lo AS min_value, hi AS max_value, count(value) AS row_count
FROM bins LEFT JOIN binned USING (feature, bin)
GROUP BY feature, bin, lo, hi
"""

BOX_PLOT_STATS = f"""
WITH {_FENCES_CTE}
SELECT dimension, category, value_count, q1, median, q3,
       min(revenue) FILTER (revenue BETWEEN low AND high) AS whisker_low,
       max(revenue) FILTER (revenue BETWEEN low AND high) AS whisker_high,
       count(*) FILTER (revenue NOT BETWEEN low AND high) AS outlier_count
FROM fenced GROUP BY ALL
"""

CITY_OUTLIERS = f"""
WITH {_FENCES_CTE}
SELECT record_id, category AS city, revenue, CASE WHEN revenue < low THEN 'low' ELSE 'high' END AS direction,
       CASE WHEN revenue < low THEN low ELSE high END AS fence
FROM fenced WHERE dimension = 'city' AND revenue NOT BETWEEN low AND high
"""
