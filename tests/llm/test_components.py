import random

from tests.llm.corpora import collect_sorted_by_id, min_reachable_nodes
from tillcast.llm.components import with_component_minimum
from tillcast.session import TASK_ROWS
from tillcast.sources.tables import create_local_dataframe


def test_finds_chain_star_and_clique_components_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS.key, 120)
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(200)] + [(400, n) for n in range(250, 400)]
    edges += [tuple(rng.choices(range(410, 430), k=2)) for _ in range(100)]
    edges += [tuple(rng.choices(range(430, 600), k=2)) for _ in range(80)]
    nodes_df = session.range(620).selectExpr("id AS node", "id AS value")
    edges_df = create_local_dataframe(
        session, edges, "left long, right long"
    ).repartition(8)
    rows = collect_sorted_by_id(
        with_component_minimum(nodes_df, edges_df, "value", "least")
    )
    assert [row.least for row in rows] == min_reachable_nodes(620, edges)
