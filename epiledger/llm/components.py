"""Connected components of an id graph, computed without collecting it to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from epiledger.operators.joins import join_lookup
from epiledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to ``root``, the lowest id in its component.

    Root nodes are omitted, and edges with a null endpoint are ignored. Each iteration sets a node's
    parent to its lowest neighbour and replaces each edge's endpoints with their parents (Liu and
    Tarjan, 2019). The edge count never grows, and path lengths halve on each iteration.
    """
    src, dst = (col(name) for name in ("first", "second"))
    edges = edges.toDF("first", "second")
    while True:
        oriented_edges = edges.filter(src != dst).select(
            greatest(src, dst).alias("node"), least(src, dst).alias("lower")
        )
        oriented_edges = materialize(oriented_edges.distinct())
        parents = materialize(
            oriented_edges.groupBy("node").agg(F.min("lower").alias("root"))
        )
        with_parents = join_lookup(
            oriented_edges, parents, "node", "inner", spread_by="lower"
        )
        lower_parents = parents.toDF("lower", "lower_root")
        with_parents = join_lookup(
            with_parents,
            lower_parents,
            "lower",
            spread_by="node",
            sizes_from=oriented_edges,
        )

        is_parent_edge = col("lower") == col("root")
        if with_parents.filter(
            ~is_parent_edge | col("lower_root").isNotNull()
        ).isEmpty():
            return parents
        edges = with_parents.select(
            when(is_parent_edge, col("node")).otherwise(col("root")).alias("first"),
            coalesce("lower_root", "lower").alias("second"),
        )
