"""DuckDB SQL equivalents of the jobs in ``tillcast.plans.inputs`` that do not use random sampling."""

from tillcast.plans.shared_sql import (
    MEASURE_LIST,
    SPLIT_EXPR,
    all_finite,
    date_features_subquery,
    rank,
    unpivot_subquery,
)


def _vocabulary(train_predicate: str) -> str:
    return f"""
vocabulary AS (
    SELECT dimension, category, {rank("count(*) DESC, category", by="dimension")} - 1 AS place
    FROM {unpivot_subquery("restaurants", "record_id")} WHERE category IS NOT NULL AND {train_predicate}
    GROUP BY dimension, category
)"""


def _size(dimension: str) -> str:
    return f"(SELECT CAST(count(*) AS INT) FROM vocabulary AS known WHERE known.dimension = {dimension})"


def _build_index_ctes(table: str) -> str:
    return f"""
sized AS (
    SELECT *, {_size("'city'")} AS cities, {_size("'brand'")} AS brands, {_size("'service_type'")} AS types
    FROM {table}
),
indexed AS (
    SELECT sized.*, c.place AS city_place, b.place AS brand_place, t.place AS type_place,
           list_filter([c.place, cities + b.place, cities + brands + t.place], lambda s: s IS NOT NULL) AS hot_slots
    FROM sized
    LEFT JOIN vocabulary AS c ON c.dimension = 'city' AND c.category = city
    LEFT JOIN vocabulary AS b ON b.dimension = 'brand' AND b.category = brand
    LEFT JOIN vocabulary AS t ON t.dimension = 'service_type' AND t.category = service_type
)"""


CATEGORY_INDEXES = f"""
WITH {_vocabulary("record_id % 5 <> 0")},
mapped AS (
    SELECT dimension, place, vocabulary.category, {SPLIT_EXPR} AS side
    FROM {unpivot_subquery("restaurants", "record_id")} LEFT JOIN vocabulary USING (dimension, category)
    UNION ALL SELECT unnest(['city', 'brand', 'service_type']), NULL, NULL, NULL
)
SELECT dimension, coalesce(place, {_size("mapped.dimension")}) AS category_index, category,
       count(*) FILTER (side = 'train') AS train_rows, count(*) FILTER (side = 'test') AS test_rows
FROM mapped GROUP BY dimension, place, category
"""

UNSEEN_CATEGORIES = f"""
SELECT dimension, category, count(*) AS planned_rows,
       count(*) / (SELECT count(*) FROM planned_restaurants) AS planned_share
FROM {unpivot_subquery("planned_restaurants", "plan_id")}
ANTI JOIN {unpivot_subquery("restaurants", "record_id")} USING (dimension, category)
GROUP BY dimension, category
"""

PLANNED_ONE_HOT = f"""
WITH {_vocabulary("true")}, {_build_index_ctes("planned_restaurants")}
SELECT plan_id, coalesce(city_place, cities) AS city_index, coalesce(brand_place, brands) AS brand_index,
       coalesce(type_place, types) AS type_index, cities + brands + types AS slot_count, hot_slots
FROM indexed
"""

MODEL_INPUTS = f"""
WITH {_vocabulary("record_id % 5 <> 0")}, {_build_index_ctes(date_features_subquery("restaurants"))}
SELECT record_id, {SPLIT_EXPR} AS side, revenue,
       list_transform(range(cities + brands + types), lambda s: CAST(list_contains(hot_slots, s) AS DOUBLE))
           || [days_open, open_year, open_month, {MEASURE_LIST}] AS features
FROM indexed WHERE opened_on IS NOT NULL AND {all_finite(f"[revenue, {MEASURE_LIST}]")}
"""
