"""DuckDB reference queries for ``tillcast.plans.correlations``."""

from tillcast.plans.shared_sql import (
    CELLS_CTE,
    MEASURE_LIST,
    RANKING_CTE,
    all_finite,
    bin_index,
    correlation,
    rank,
)

REVENUE_CORRELATIONS = f"WITH {RANKING_CTE} SELECT * FROM ranking"

TOP_FEATURE_MATRIX = f"""
WITH {RANKING_CTE},
chosen AS (SELECT list_append(list(feature), 'revenue') AS names FROM ranking WHERE feature_rank <= 15),
pairs AS (SELECT column_a, unnest(names) AS column_b FROM (SELECT unnest(names) AS column_a, names FROM chosen)),
chosen_cells AS (
    SELECT record_id, feature, value FROM cells JOIN ranking USING (feature) WHERE feature_rank <= 15
    UNION ALL SELECT record_id, 'revenue', revenue FROM restaurants WHERE isfinite(revenue)
),
paired AS (
    SELECT a.feature AS column_a, b.feature AS column_b, a.value AS x, b.value AS y
    FROM chosen_cells AS a JOIN chosen_cells AS b USING (record_id)
)
SELECT column_a, column_b, count(x) AS pair_count, {correlation("x", "y")} AS correlation
FROM pairs LEFT JOIN paired USING (column_a, column_b)
GROUP BY column_a, column_b
"""

FULL_CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT record_id, unnest(range(201)) AS number, unnest([revenue, {MEASURE_LIST}]) AS value
    FROM restaurants WHERE {all_finite(f"[revenue, {MEASURE_LIST}]")}
),
pairs AS (SELECT a, unnest(range(a + 1, 201)) AS b FROM range(200) AS t(a)),
figures AS (
    SELECT x.number AS a, y.number AS b, count(*) AS used, {correlation("x.value", "y.value")} AS correlation
    FROM cells AS x JOIN cells AS y ON x.record_id = y.record_id AND x.number < y.number
    GROUP BY x.number, y.number
)
SELECT CASE WHEN a = 0 THEN 'revenue' ELSE 'x' || a END AS column_a, 'x' || b AS column_b,
       coalesce(used, 0) AS row_count, correlation
FROM pairs LEFT JOIN figures USING (a, b)
"""

SCATTER_GRIDS = f"""
WITH {RANKING_CTE},
points AS (
    SELECT feature, feature_rank, value, revenue, min(value) OVER own AS x_lo, max(value) OVER own AS x_hi,
           min(revenue) OVER own AS y_lo, max(revenue) OVER own AS y_hi
    FROM cells JOIN ranking USING (feature) WHERE feature_rank <= 6 AND isfinite(revenue)
    WINDOW own AS (PARTITION BY feature)
)
SELECT feature, feature_rank, {bin_index("value", "x_lo", "x_hi")} AS feature_bin,
       {bin_index("revenue", "y_lo", "y_hi")} AS revenue_bin, count(*) AS row_count
FROM points GROUP BY ALL
"""

TOP_FEATURES_PER_CITY = f"""
WITH {CELLS_CTE},
figures AS (
    SELECT city, feature, count(*) AS pair_count, {correlation("value", "revenue")} AS correlation
    FROM cells WHERE isfinite(revenue) AND city IS NOT NULL GROUP BY city, feature
)
SELECT city, feature, {rank("abs(correlation) DESC, number", by="city")} AS feature_rank, pair_count, correlation
FROM figures JOIN features USING (feature) WHERE correlation IS NOT NULL
QUALIFY feature_rank <= 20
"""

# Subtract each feature's minimum to preserve precision when its variation is small relative to its magnitude.
SINGLE_FEATURE_FITS = f"""
WITH {CELLS_CTE},
train AS (
    SELECT *, value - min(value) OVER (PARTITION BY feature) AS rise
    FROM cells WHERE isfinite(revenue) AND record_id % 5 <> 0
),
test AS (SELECT * FROM cells WHERE isfinite(revenue) AND record_id % 5 = 0),
lines AS (
    SELECT feature, count(value) AS train_rows, CASE WHEN max(rise) > 0 THEN regr_slope(revenue, rise) END AS slope,
           avg(revenue) - slope * avg(value) AS intercept
    FROM features LEFT JOIN train USING (feature) GROUP BY feature
),
errors AS (SELECT *, revenue - intercept - slope * value AS miss FROM lines LEFT JOIN test USING (feature))
SELECT feature, train_rows, count(value) AS test_rows, slope, intercept,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN min(revenue) < max(revenue) THEN 1 - avg(miss * miss) / var_pop(revenue) END AS r2
FROM errors GROUP BY feature, train_rows, slope, intercept
"""
