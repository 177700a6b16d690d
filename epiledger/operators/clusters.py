"""K-means clustering of municipalities: selection of k and cluster summaries."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    get,
    inline,
    lit,
    row_number,
    when,
)

from epiledger.operators import kmeans
from epiledger.operators.features import (
    FEATURES,
    FeatureSpace,
    build_municipality_features,
)
from epiledger.operators.kmeans import Clustering
from epiledger.operators.silhouette import compute_silhouette_scores
from epiledger.sources.scratch import materialize
from epiledger.sources.tables import CaseTables

CANDIDATE_KS = range(2, 11)


class ScoredClustering(NamedTuple):
    """A clustering with its mean silhouette score."""

    clustering: Clustering
    silhouette: float


def select_best_clustering(candidates: Sequence[ScoredClustering]) -> Clustering:
    """Return the first candidate with the highest silhouette, or a single cluster if none exist."""
    if not candidates:
        return Clustering(np.zeros((1, len(FEATURES))), inertia=float("nan"))
    best_score = max(candidate.silhouette for candidate in candidates)
    return next(
        model for model, silhouette in candidates if silhouette > best_score - 1e-12
    )


class Profiles:
    """The materialised municipality feature table and its feature space."""

    def __init__(self, features: DataFrame):
        self.features = materialize(features)
        self.space = FeatureSpace.of(self.features)
        self.points = self.space.with_points(self.features)

    @classmethod
    def of(cls, tables: CaseTables) -> "Profiles":
        return cls(build_municipality_features(tables))

    def candidates(self, ks: Sequence[int] = CANDIDATE_KS) -> list[ScoredClustering]:
        """Fit a clustering for each feasible k and score them all, computing distances once."""
        clusterings = kmeans.fit(self.points, ks)
        if not clusterings:
            return []
        labelled = kmeans.with_assignments(self.points, clusterings).withColumn(
            "labels", col("assignments.cluster")
        )
        scores = compute_silhouette_scores(labelled, self.space.size)
        mean_scores = dict(scores.groupBy("grouping").avg("silhouette").collect())
        return [
            ScoredClustering(model, mean_scores[i])
            for i, model in enumerate(clusterings)
        ]

    def selection(self, candidates: Sequence[ScoredClustering]) -> DataFrame:
        """Return inertia and silhouette per k for an elbow chart, flagging the best k."""
        best = select_best_clustering(candidates)
        columns = {
            "k": pa.array([model.k for model, _ in candidates], pa.int32()),
            "point_count": pa.array([self.space.size] * len(candidates), pa.int64()),
            "inertia": pa.array(
                [model.inertia for model, _ in candidates], pa.float64()
            ),
            "silhouette": pa.array(
                [silhouette for _, silhouette in candidates], pa.float64()
            ),
            "is_best": pa.array([model is best for model, _ in candidates], pa.bool_()),
        }
        return self.features.sparkSession.createDataFrame(pa.table(columns))

    def members(self, *clusterings: Clustering) -> DataFrame:
        """Return feature rows per clustering, with ``k``, ``cluster`` and ``centre_distance``."""
        return (
            kmeans.with_assignments(self.points, clusterings)
            .select(*self.features.columns, inline("assignments"))
            .withColumnRenamed("distance", "centre_distance")
        )

    def silhouettes_by(self, label_column: str) -> DataFrame:
        """Compute each municipality's silhouette, using ``label_column`` as the cluster label."""
        labelled = self.points.withColumn("labels", array(label_column))
        scores = materialize(compute_silhouette_scores(labelled, self.space.size))
        return self.points.join(scores, "id").select(
            "id_municipio",
            label_column,
            "own_distance",
            "other_distance",
            "silhouette",
            scores.agg(avg("silhouette")).scalar().alias("mean_silhouette"),
        )


def sizes(members: DataFrame) -> DataFrame:
    """Count the municipalities in each cluster."""
    return members.groupBy("k", "cluster").agg(count("*").alias("cluster_size"))


def fitted_cluster_size(clusterings: Sequence[Clustering]) -> Column:
    """Return the cluster size recorded during fitting, for rows of ``Profiles.members``."""
    size_expr = lit(None)
    for model in clusterings:
        cluster_size = get(lit(list(model.sizes)), "cluster")
        size_expr = when(col("k") == model.k, cluster_size).otherwise(size_expr)
    return size_expr.cast("bigint").alias("cluster_size")


def compute_cluster_means(members: DataFrame) -> DataFrame:
    """Compute each cluster's size and unscaled feature means."""
    means = (
        avg(col(name).cast("decimal(22,6)"))
        .cast("decimal(22,2)")
        .cast("double")
        .alias(name)
        for name in FEATURES
    )
    return members.groupBy("cluster").agg(count("*").alias("qtd_municipios"), *means)


def largest_members(members: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` municipalities by notification count in each cluster."""
    rank_window = Window.partitionBy("cluster").orderBy(
        desc("total_notificacoes"), "id_municipio"
    )
    return members.select(
        "cluster",
        row_number().over(rank_window).alias("member_rank"),
        "id_municipio",
        "nm_municipio",
        "sg_uf",
        "total_notificacoes",
        "confirmados",
        "taxa_confirmacao_pct",
        "taxa_letalidade_pct",
    ).filter(col("member_rank") <= top_n)
