"""Graph algorithms implemented as iterative joins. The iteration count is logarithmic in the longest path length.

Each iteration is checkpointed to shared scratch storage, which truncates the lineage and limits recomputation after
an executor failure to one iteration. Each checkpoint replaces the previous one, so storage use does not grow with
the number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.operators.joins import lookup_join
from fibreledger.session import IterationCheckpointer


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``edges_df`` must have two columns of the same orderable type. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and
    a node's neighbours are only ever aggregated, so a high-degree node does not cause a straggler task.
    """
    links_df = edges_df.select(
        F.greatest(*edges_df.columns).alias("node"),
        F.least(*edges_df.columns).alias("root"),
    )
    checkpointer = IterationCheckpointer(edges_df.sparkSession)
    links_df = checkpointer.store(links_df.filter("node != root").distinct())
    while True:
        updated_df = (
            _small_star(_large_star(links_df))
            .groupBy("node", "root")
            .agg(F.bool_or("moved").alias("moved"))
        )
        updated_df = checkpointer.store(updated_df)
        links_df = updated_df.drop("moved")
        if updated_df.filter("moved").isEmpty():
            return links_df


def find_chain_roots(parents_df: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth`` to a forest given as ``node`` and non-null ``parent`` columns.

    Uses pointer jumping: each iteration advances a node to its ancestor's ancestor. Nodes that have reached their
    root are not looked up again.
    """
    checkpointer = IterationCheckpointer(parents_df.sparkSession)
    state_df = checkpointer.store(
        parents_df.selectExpr(
            "node", "parent", "parent as root", "1 as depth", "false as arrived"
        )
    )
    while not state_df.filter("not arrived").isEmpty():
        ancestors_df = state_df.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "arrived").alias("ahead"),
        )
        updated_df = lookup_join(
            state_df.filter("not arrived"), ancestors_df, ["root"]
        ).selectExpr(
            "node",
            "parent",
            "coalesce(ahead.root, root) as root",
            "depth + coalesce(ahead.depth, 0) as depth",
            "coalesce(ahead.arrived, true) as arrived",
        )
        state_df = checkpointer.store(
            updated_df.unionByName(state_df.filter("arrived"))
        )
    return state_df.drop("arrived")


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return lookup_join(edges_df, min_neighbours_df, ["root"]).selectExpr(
        "node", "coalesce(smallest, root) as root", "smallest is not null as moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to the node's smallest neighbour."""
    return lookup_join(edges_df, _find_min_neighbours(edges_df), ["node"]).selectExpr(
        "if(root = smallest, node, root) as node",
        "smallest as root",
        "moved or root != smallest as moved",
    )
