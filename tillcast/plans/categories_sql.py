"""DuckDB reference queries for ``tillcast.plans.categories``."""

from tillcast.plans.shared_sql import (
    finite_or_null,
    mean_amount,
    to_micro_dollars,
    rank,
    unpivot_subquery,
    round_to_cents,
)
from tillcast.schema import SERVICE_TYPES

_AVG_REVENUE = mean_amount("revenue")
_FINITE_REVENUE = finite_or_null("revenue")
_ORDER_BY_NAME = "city NULLS LAST, brand NULLS LAST, service_type NULLS LAST"

CATEGORY_PROFILES = f"""
SELECT dimension, category, count(*) AS row_count, {_AVG_REVENUE} AS avg_revenue,
       {round_to_cents(f"stddev_samp({_FINITE_REVENUE})")} AS std_revenue,
       {round_to_cents(f"min({_FINITE_REVENUE})")} AS min_revenue, {round_to_cents(f"max({_FINITE_REVENUE})")} AS max_revenue
FROM {unpivot_subquery("restaurants", "revenue")}
GROUP BY dimension, category
"""

RANKED_CATEGORY_PROFILES = f"""
SELECT *, {rank("avg_revenue DESC NULLS LAST, category NULLS LAST", by="dimension")} AS revenue_rank
FROM ({CATEGORY_PROFILES})
"""

CATEGORY_RANKINGS = f"""
WITH grouped AS (
    SELECT CASE grouping(city, brand, service_type) WHEN 0 THEN 'top_combination' WHEN 3 THEN 'city'
               WHEN 5 THEN 'brand' ELSE 'service_type' END AS section,
           city, brand, service_type, count(*) AS row_count, {_AVG_REVENUE} AS avg_revenue,
           avg({to_micro_dollars("revenue")}) AS unrounded
    FROM restaurants GROUP BY GROUPING SETS ((city), (brand), (service_type), (city, brand, service_type))
)
SELECT section, {rank(f"avg_revenue DESC NULLS LAST, {_ORDER_BY_NAME}", by="section")} AS revenue_rank,
       city, brand, service_type, row_count, avg_revenue
FROM grouped QUALIFY section <> 'top_combination' OR revenue_rank <= 10
UNION ALL (
    SELECT 'best_combination', 1, city, brand, service_type, row_count, avg_revenue
    FROM grouped WHERE section = 'top_combination' ORDER BY unrounded DESC NULLS LAST, {_ORDER_BY_NAME} LIMIT 1
)
"""

RANKED_FORMATS = f"""
SELECT brand, service_type, count(*) AS row_count, {_AVG_REVENUE} AS avg_revenue,
       {rank("avg_revenue DESC NULLS LAST, brand NULLS LAST, service_type NULLS LAST")} AS revenue_rank
FROM restaurants GROUP BY brand, service_type
"""

_PIVOT_CONDITIONS = {name: f"= '{name}'" for name in SERVICE_TYPES} | {
    "other_types": f"NOT IN {SERVICE_TYPES}"
}
_PIVOT_COLUMNS = ", ".join(
    mean_amount(f"CASE WHEN service_type {condition} THEN revenue END") + f" AS {name}"
    for name, condition in _PIVOT_CONDITIONS.items()
)

FORMAT_PIVOT = f"""
SELECT brand, {_PIVOT_COLUMNS}
FROM restaurants WHERE isfinite(revenue) AND brand IS NOT NULL AND service_type IS NOT NULL
GROUP BY brand
"""

BEST_FORMAT_PER_CITY = f"""
WITH used AS (
    SELECT * FROM restaurants
    WHERE isfinite(revenue) AND city IS NOT NULL AND brand IS NOT NULL AND service_type IS NOT NULL
),
formats AS (
    SELECT city, brand, service_type, count(*) AS row_count, {_AVG_REVENUE} AS avg_revenue
    FROM used GROUP BY city, brand, service_type
),
cities AS (SELECT city, {_AVG_REVENUE} AS city_avg_revenue FROM used GROUP BY city)
SELECT * FROM formats JOIN cities USING (city)
QUALIFY {rank("avg_revenue DESC, brand, service_type", by="city")} = 1
"""

STEADY_CITIES = f"""
WITH cities AS (
    SELECT city, count(*) AS value_count, {_AVG_REVENUE} AS avg_revenue,
           {round_to_cents("stddev_samp(revenue)")} AS std_revenue
    FROM restaurants WHERE isfinite(revenue) AND city IS NOT NULL GROUP BY city HAVING count(*) > 1
),
counted AS (
    SELECT *, (
        SELECT count(*) FROM cities AS rival
        WHERE rival.avg_revenue >= own.avg_revenue AND rival.std_revenue <= own.std_revenue
          AND (rival.avg_revenue > own.avg_revenue OR rival.std_revenue < own.std_revenue)
    ) AS beaten_by
    FROM cities AS own
)
SELECT *, beaten_by = 0 AS is_unbeaten FROM counted
"""
