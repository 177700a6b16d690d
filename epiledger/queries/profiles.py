"""Municipality profiling and clustering queries."""

from pyspark.sql import DataFrame, SparkSession

from epiledger.operators import clusters, features, kmeans
from epiledger.operators.clusters import Profiles
from epiledger.plans.clustering import cluster_municipalities
from epiledger.sources.scratch import materialize, new_scratch_path
from epiledger.sources.tables import TableFolder

# Cluster counts (k) that dashboard users can select.
SELECTABLE_KS = range(2, 9)


def municipality_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute eight epidemiological features for each municipality of residence."""
    return features.build_municipality_features(TableFolder(spark, folder))


def municipality_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for each feature across municipalities."""
    return features.summarize_features(
        materialize(municipality_features(spark, folder))
    )


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the municipality features as z-scores."""
    profiles = Profiles.of(TableFolder(spark, folder))
    return profiles.features.select("id_municipio", *profiles.space.standard_scores())


def principal_component_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Project each municipality onto the first two principal components."""
    profiles = Profiles.of(TableFolder(spark, folder))
    return profiles.space.with_component_scores(profiles.features).select(
        "id_municipio", "pc1", "pc2", "variance_ratio1", "variance_ratio2"
    )


def silhouette_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each municipality's silhouette score, using its state as the cluster label."""
    return Profiles.of(TableFolder(spark, folder)).silhouettes_by("sg_uf")


def cluster_count_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the inertia and silhouette score for each k from 2 to 10."""
    profiles = Profiles.of(TableFolder(spark, folder))
    return profiles.selection(profiles.candidates())


def clusters_for_chosen_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return each municipality's cluster assignment for every selectable k."""
    profiles = Profiles.of(TableFolder(spark, folder))
    clusterings = kmeans.fit(profiles.points, SELECTABLE_KS)
    return profiles.members(*clusterings).select(
        "k",
        "id_municipio",
        "cluster",
        clusters.fitted_cluster_size(clusterings),
        "centre_distance",
    )


def municipality_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clustering report and return each municipality's cluster and PCA scores."""
    report = cluster_municipalities(
        TableFolder(spark, folder), new_scratch_path(spark, "clusters")
    )
    return report["assignment"].select(
        "id_municipio",
        "nm_municipio",
        "sg_uf",
        "total_notificacoes",
        "confirmados",
        "taxa_confirmacao_pct",
        "k",
        "cluster",
        "pc1",
        "pc2",
    )


def _get_best_clustering_members(spark: SparkSession, folder: str) -> DataFrame:
    profiles = Profiles.of(TableFolder(spark, folder))
    return profiles.members(clusters.select_best_clustering(profiles.candidates()))


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size and feature means of each cluster."""
    return clusters.compute_cluster_means(_get_best_clustering_members(spark, folder))


def top_municipalities_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten municipalities by notification count in each cluster."""
    return clusters.largest_members(_get_best_clustering_members(spark, folder))
