"""Near-duplicate clusters, each labelled with its minimum id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.llm.steps import store_narrow
from tidewharf.operators.graphs import connected_components
from tidewharf.operators.joins import join_dimension
from tidewharf.sources.scratch import write_and_count

_EDGES_PER_TASK = 500_000


def with_component_id(
    nodes: DataFrame, node_col: str, min_id_col: str, edges: DataFrame
) -> DataFrame:
    """Add `component_id`: the minimum `min_id_col` in each node's connected component.

    `nodes` must be unique on `node_col`, which the edge columns `src` and `dst` reference.
    """
    # Materialize first, so that edge generation and merging do not each hold a Python worker.
    # More edges per task means fewer merge iterations.
    stored_edges, edge_count = write_and_count(store_narrow, edges)
    coalesced_edges = stored_edges.coalesce(edge_count // _EDGES_PER_TASK + 1)
    components = connected_components(
        coalesced_edges, _EDGES_PER_TASK
    ).withColumnRenamed("node", node_col)
    linked_nodes = store_narrow(
        components.join(nodes.select(*sorted({node_col, min_id_col})), node_col)
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min(min_id_col).alias("component_id")
    )
    labelled_nodes = join_dimension(linked_nodes, component_ids, "component").select(
        node_col, "component_id"
    )
    return nodes.join(labelled_nodes, node_col, "left").withColumn(
        "component_id", F.coalesce("component_id", min_id_col)
    )
