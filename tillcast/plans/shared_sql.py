"""DuckDB SQL fragments shared by multiple queries."""

from tillcast.schema import DIMENSIONS, MEASURES

MEASURE_LIST = ", ".join(MEASURES)


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def all_finite(values: str) -> str:
    return f"len(list_filter({values}, lambda v: v IS NULL OR NOT isfinite(v))) = 0"


def to_micro_dollars(amount: str) -> str:
    return (
        f"CAST(CAST({finite_or_null(amount)} AS DECIMAL(28, 6)) * 1000000 AS HUGEINT)"
    )


def rounded_mean(micro_dollars: str) -> str:
    """Return SQL for the mean of micro-dollar amounts in dollars, rounded half up to cents with integer arithmetic."""
    total = f"sum({micro_dollars})"
    count = f"count({micro_dollars})"
    return f"CAST(sign({total}) * ((abs({total}) + 5000 * {count}) // (10000 * {count})) AS DOUBLE) / 100"


def mean_amount(amount: str) -> str:
    return rounded_mean(to_micro_dollars(amount))


def round_to_cents(amount: str) -> str:
    return f"CAST(round(CAST({amount} AS DECIMAL(28, 8)), 2) AS DOUBLE)"


def correlation(x: str, y: str) -> str:
    return f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN round(corr({x}, {y}), 6) END"


def parse_iso_date(text: str) -> str:
    is_iso = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {is_iso} THEN TRY_CAST({text} AS DATE) END"


def bin_index(value: str, low: str, high: str) -> str:
    index_expr = (
        f"least(39, floor(40 * (CAST({value} AS DOUBLE) - {low}) / ({high} - {low})))"
    )
    return f"CAST(CASE WHEN {high} > {low} THEN {index_expr} ELSE 0 END AS INT)"


def rank(order_by: str, by: str = "NULL") -> str:
    return f"CAST(row_number() OVER (PARTITION BY {by} ORDER BY {order_by}) AS INT)"


def unpivot_subquery(table: str, columns: str) -> str:
    """Return a subquery that unpivots the table into one row per input row and dimension."""
    selects = (
        f"SELECT '{name}' AS dimension, {name} AS category, {columns} FROM {table}"
        for name in DIMENSIONS
    )
    return f"({' UNION ALL '.join(selects)})"


def date_features_subquery(table: str) -> str:
    """Return a subquery that adds date features to the table."""
    return f"""(
    SELECT *, CAST(year(opened_on) AS INT) AS open_year, CAST(month(opened_on) AS INT) AS open_month,
           CAST(DATE '2022-12-31' - opened_on AS INT) AS days_open
    FROM (SELECT *, {parse_iso_date("open_date")} AS opened_on FROM {table})
)"""


SPLIT_EXPR = "CASE WHEN record_id % 5 = 0 THEN 'test' ELSE 'train' END"

CELLS_CTE = f"""
features AS (SELECT number, 'x' || number AS feature FROM range(1, {len(MEASURES) + 1}) AS t(number)),
cells AS (
    SELECT record_id, city, revenue, feature, value
    FROM (UNPIVOT restaurants ON {MEASURE_LIST} INTO NAME feature VALUE value)
    WHERE isfinite(value)
)"""

RANKING_CTE = f"""{CELLS_CTE},
ranking AS (
    SELECT feature, count(value) AS pair_count, {correlation("value", "revenue")} AS correlation,
           {rank("abs(correlation) DESC NULLS LAST, number")} AS feature_rank
    FROM features LEFT JOIN (SELECT * FROM cells WHERE isfinite(revenue)) USING (feature)
    GROUP BY feature, number
)"""
