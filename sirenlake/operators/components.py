"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the lowest-hash node among itself and its neighbours. The graph
shrinks by a constant factor in expectation regardless of topology, so even a chain of n nodes takes
about log n iterations, each cheaper than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.storage.scratch import observe_row_count, materialize


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("lot"),
            F.col(node_col).alias("node"),
        )

    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            F.least(F.min(build_sort_key("neighbour")), build_sort_key("node"))[
                "node"
            ].alias("component")
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    return edges.select("leader_a", "leader_b")


def _simplify_graph(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize distinct undirected edges without self-loops and return them with their count."""
    distinct_edges, observation = observe_row_count(
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return materialize(distinct_edges), observation.get["rows"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge to another node.

    ``edges`` must have two columns of the same type. A component's ID is one of its node IDs.
    """
    leader_mappings = []
    edges, edge_count = _simplify_graph(edges)
    while edge_count:
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings)))
        )
        edges, edge_count = _simplify_graph(_contract_edges(edges, leader_mappings[-1]))

    # Propagate labels back from the last (smallest) iteration so each mapping is joined only once.
    labels = (
        leader_mappings.pop() if leader_mappings else edges.toDF("node", "component")
    )
    for mapping in reversed(leader_mappings):
        labels = with_component(
            mapping.toDF("member", "leader"), "leader", labels
        ).selectExpr("member AS node", "component")
    return labels


def with_component(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``. An isolated node is its own component."""
    labelled_df = df.join(labels.toDF(node_col, "component"), node_col, "left")
    return labelled_df.withColumn("component", F.coalesce("component", node_col))
