"""DuckDB SQL equivalents of the jobs in ``tillcast.plans.forecasts``."""

from tillcast.plans.shared_sql import (
    bin_index,
    mean_amount,
    to_micro_dollars,
    rank,
    rounded_mean,
    unpivot_subquery,
)

RESIDUALS_CTE = """
compared AS (
    SELECT *, revenue - prediction AS residual
    FROM revenue_forecasts WHERE isfinite(revenue) AND isfinite(prediction)
)"""

_LEADERBOARD_CTE = f"""{RESIDUALS_CTE},
board AS (
    SELECT model_name, count(*) AS row_count, sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae,
           CASE WHEN min(revenue) < max(revenue) THEN 1 - avg(residual * residual) / var_pop(revenue) END AS r2,
           avg(residual) AS bias, {rank("rmse, model_name")} AS model_rank
    FROM compared GROUP BY model_name
)"""

_ORDER_BY_NAME = "city NULLS LAST, brand NULLS LAST, service_type NULLS LAST"
_MEAN_ABS_ERROR = rounded_mean(
    f"abs({to_micro_dollars('revenue')} - {to_micro_dollars('prediction')})"
)

LEADERBOARD = f"WITH {_LEADERBOARD_CTE} SELECT * EXCLUDE (bias), model_rank = 1 AS is_best FROM board"

SCORECARD = f"""
WITH {_LEADERBOARD_CTE}
SELECT model_name, printf('$%,.2f', rmse) AS rmse_text, printf('$%,.2f', mae) AS mae_text,
       printf('$%,.2f', bias) AS bias_text, printf('%.4f', r2) AS r2_text, model_rank = 1 AS is_best
FROM board
"""

BEST_MODEL_RESIDUALS = f"""
WITH {_LEADERBOARD_CTE}
SELECT forecast_id, model_name, revenue, prediction, residual, abs(residual) AS abs_error
FROM compared JOIN board USING (model_name) WHERE model_rank = 1
"""

RESIDUAL_STATS = f"""
WITH {RESIDUALS_CTE}
SELECT model_name, count(*) AS row_count, avg(residual) AS mean_residual, stddev_samp(residual) AS std_residual,
       least(min(revenue), min(prediction)) AS axis_min, greatest(max(revenue), max(prediction)) AS axis_max
FROM compared GROUP BY model_name
"""

RESIDUAL_HISTOGRAMS = f"""
WITH {RESIDUALS_CTE},
spans AS (SELECT model_name, min(residual) AS lo, max(residual) AS hi FROM compared GROUP BY model_name),
bins AS (SELECT *, CAST(unnest(range(CASE WHEN hi > lo THEN 40 ELSE 1 END)) AS INT) AS bin FROM spans),
binned AS (
    SELECT model_name, residual, {bin_index("residual", "lo", "hi")} AS bin
    FROM compared JOIN spans USING (model_name)
)
SELECT model_name, bin, lo + bin * (hi - lo) / 40 AS bin_low, lo + (bin + 1) * (hi - lo) / 40 AS bin_high,
       count(residual) AS row_count
FROM bins LEFT JOIN binned USING (model_name, bin)
GROUP BY model_name, bin, lo, hi
"""

ACTUAL_VS_PREDICTED_GRIDS = f"""
WITH {RESIDUALS_CTE}
SELECT model_name, {bin_index("revenue", "axis_min", "axis_max")} AS actual_bin,
       {bin_index("prediction", "axis_min", "axis_max")} AS predicted_bin, count(*) AS row_count
FROM compared JOIN ({RESIDUAL_STATS}) USING (model_name)
GROUP BY model_name, actual_bin, predicted_bin
"""

CATEGORY_ROLLUPS = f"""
WITH {RESIDUALS_CTE}
SELECT model_name, dimension, category, count(*) AS row_count, {mean_amount("prediction")} AS avg_predicted,
       {mean_amount("revenue")} AS avg_actual, {_MEAN_ABS_ERROR} AS avg_error,
       {rank("avg_predicted DESC, category NULLS LAST", by="model_name, dimension")} AS predicted_rank
FROM {unpivot_subquery("compared", "model_name, revenue, prediction")}
GROUP BY model_name, dimension, category
"""

TOP_COMBINATIONS = f"""
WITH {RESIDUALS_CTE},
combinations AS (
    SELECT model_name, city, brand, service_type, count(*) AS row_count,
           {mean_amount("prediction")} AS avg_predicted, {mean_amount("revenue")} AS avg_actual
    FROM compared GROUP BY model_name, city, brand, service_type
)
SELECT model_name, {rank(f"avg_predicted DESC, {_ORDER_BY_NAME}", by="model_name")} AS predicted_rank,
       * EXCLUDE (model_name), {rank(f"avg_actual DESC, {_ORDER_BY_NAME}", by="model_name")} AS actual_rank
FROM combinations QUALIFY predicted_rank <= 10
"""
