"""DuckDB SQL equivalent of the feature standardization in ``tillcast.plans.segments``."""

from tillcast.plans.shared_sql import RANKING_CTE

_SCORE_COLUMNS = ", ".join(
    f"max(z) FILTER (feature_rank = {rank}) AS z{rank}" for rank in range(1, 21)
)

STANDARD_SCORES = f"""
WITH {RANKING_CTE},
kept AS (
    SELECT record_id, feature_rank, value FROM cells JOIN ranking USING (feature) WHERE feature_rank <= 20
    QUALIFY count(*) OVER (PARTITION BY record_id) = 20
),
scales AS (
    SELECT feature_rank, avg(value) AS mean, CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS spread
    FROM kept GROUP BY feature_rank
),
scores AS (SELECT *, coalesce((value - mean) / spread, 0) AS z FROM kept JOIN scales USING (feature_rank))
SELECT record_id, {_SCORE_COLUMNS} FROM scores GROUP BY record_id
"""
