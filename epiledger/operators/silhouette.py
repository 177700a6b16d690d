"""Exact silhouette scores using non-squared Euclidean distance.

Unlike the squared variant, these scores can't be derived from centroids and need all pairwise
distances. The distance matrix is therefore split into tiles of bounded size. Each tile emits only
the sum of distances from each point to each cluster, so point pairs are never materialized as rows.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from epiledger.functions.rates import zero_if_negligible
from epiledger.operators.points import as_matrix, squared_distances

TILE_POINTS = 1024


def _sum_tile_distances(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    query_rows = rows.filter(rows["is_scored"])
    reference_rows = rows.filter(pc.invert(rows["is_scored"]))
    if not (query_rows.num_rows and reference_rows.num_rows):
        return pa.table({})
    distances = np.sqrt(
        squared_distances(
            as_matrix(query_rows["point"]), as_matrix(reference_rows["point"])
        )
    )

    partial_sums = []
    for clustering_index in range(len(rows["labels"][0])):
        reference_labels = pc.list_element(reference_rows["labels"], clustering_index)
        clusters = pc.unique(reference_labels)
        cluster_indices = np.arange(len(clusters))
        membership = (
            pc.index_in(reference_labels, clusters).to_numpy()[:, None]
            == cluster_indices
        )
        own_cluster_indices = pc.index_in(
            pc.list_element(query_rows["labels"], clustering_index), clusters
        ).fill_null(-1)
        columns = {
            "id": np.repeat(query_rows["id"].to_numpy(), len(clusters)),
            "grouping": np.full(
                query_rows.num_rows * len(clusters), clustering_index, np.int32
            ),
            "label": clusters.take(np.tile(cluster_indices, query_rows.num_rows)),
            "is_own": (
                own_cluster_indices.to_numpy()[:, None] == cluster_indices
            ).ravel(),
            "members": np.tile(membership.sum(axis=0), query_rows.num_rows),
            "distance": (distances @ membership.astype(float)).ravel(),
        }
        partial_sums.append(pa.table(columns))
    return pa.concat_tables(partial_sums)


def compute_silhouette_scores(
    points: DataFrame, point_count: int, tile_points: int = TILE_POINTS
) -> DataFrame:
    """Compute each point's silhouette score for one or more clusterings at once.

    ``points`` has a bigint ``id``, a ``point`` array and an array of ``labels``, one per clustering.
    The result has one row per ``id`` and ``grouping`` (the index into ``labels``), with the mean
    intra-cluster distance ``own_distance``, the mean nearest-cluster distance ``other_distance``
    and the ``silhouette``, which is 0 if either distance is undefined. ``point_count`` is only
    used to size the tiles.
    """
    block_count = max(math.ceil(point_count / tile_points), 1)
    block = pmod(xxhash64("id"), block_count)
    other_block = col("other").cast("bigint")
    tile_id = when(col("is_scored"), block * block_count + other_block).otherwise(
        other_block * block_count + block
    )
    label_type = points.schema["labels"].dataType.elementType.simpleString()
    distance_sums = (
        points.select("id", "point", "labels")
        .withColumn("other", explode(sequence(lit(0), lit(block_count - 1))))
        .withColumn("is_scored", explode(lit([True, False])))
        .withColumn("tile", tile_id)
        .repartition(points.sparkSession.sparkContext.defaultParallelism, "tile")
        .groupBy("tile")
        .applyInArrow(
            _sum_tile_distances,
            f"id bigint, grouping int, label {label_type}, is_own boolean, members bigint, "
            "distance double",
        )
    )
    other_member_count = F.sum("members") - col("is_own").cast("int")
    intra_distance = col("own_distance")
    nearest_distance = col("other_distance")
    return (
        distance_sums.groupBy("id", "grouping", "label", "is_own")
        .agg(
            zero_if_negligible(try_divide(F.sum("distance"), other_member_count)).alias(
                "mean"
            )
        )
        .groupBy("id", "grouping")
        .agg(
            F.min(when(col("is_own"), col("mean"))).alias("own_distance"),
            F.min(when(~col("is_own"), col("mean"))).alias("other_distance"),
        )
        .withColumn(
            "silhouette",
            zero_if_negligible(
                zeroifnull(
                    try_divide(
                        nearest_distance - intra_distance,
                        greatest(intra_distance, nearest_distance),
                    )
                )
            ),
        )
    )
