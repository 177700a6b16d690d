from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from epiledger.operators import clusters, kmeans
from epiledger.operators.features import FEATURES
from epiledger.operators.silhouette import compute_silhouette_scores
from epiledger.plans.clustering import cluster_municipalities
from epiledger.queries import profiles, profiles_sql
from tests.comparison import run_sql


def make_points_df(spark, points, **columns):
    data = {
        "id": np.arange(len(points)),
        "point": np.asarray(points, float).tolist(),
        **columns,
    }
    return spark.createDataFrame(pa.table(data))


def get_cluster_labels(points_df, clustering):
    assigned_df = kmeans.with_assignments(points_df, [clustering]).orderBy("id")
    return np.array([row.assignments[0].cluster for row in assigned_df.collect()])


def squared_distances_to_means(points, labels):
    means = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - means) ** 2).sum(axis=2)


def inertia(points, labels):
    return squared_distances_to_means(points, labels)[
        np.arange(len(points)), labels
    ].sum()


def reference_silhouettes(points, labels):
    scores = []
    for i, (point, label) in enumerate(zip(points, labels)):
        distances = np.delete(np.linalg.norm(points - point, axis=1), i)
        other_labels = np.delete(labels, i)
        means = {
            cluster: distances[other_labels == cluster].mean()
            for cluster in set(other_labels)
        }
        intra = means.pop(label, None)
        nearest = min(means.values(), default=None)
        is_defined = (
            intra is not None and nearest is not None and max(intra, nearest) > 0
        )
        scores.append((nearest - intra) / max(intra, nearest) if is_defined else 0.0)
    return np.array(scores)


@pytest.fixture(scope="module")
def sample_points(sample_folder):
    z_scores = run_sql(profiles_sql.STANDARDIZED_FEATURES, sample_folder).to_pandas()
    return z_scores.set_index("id_municipio").sort_index().to_numpy()


@pytest.fixture(scope="module")
def sample_clusters(spark, sample_folder):
    return (
        profiles.municipality_clustering(spark, sample_folder)
        .orderBy("id_municipio")
        .toPandas()
    )


def test_best_initialization_matches_exhaustive_search(spark):
    points = np.random.default_rng(2).normal(size=(8, 3))
    points = np.vstack([points, points[:1]])
    for model in kmeans.fit(make_points_df(spark, points), [2, 3]):
        labelings = (
            s for s in product(range(model.k), repeat=9) if len(set(s)) == model.k
        )
        assert model.inertia == pytest.approx(
            min(inertia(points, np.array(s)) for s in labelings)
        )


def test_rare_outliers_form_separate_cluster(spark):
    rng = np.random.default_rng(4)
    true_labels = np.repeat([0, 1, 2, 3], [30_000, 20_000, 10_000, 3])
    centres = np.array([[0, 0], [14, 0], [0, 14], [1500, 1500]])
    points = centres[true_labels] + rng.normal(size=(len(true_labels), 2))
    df = make_points_df(spark, points)
    (model,) = kmeans.fit(df, [4])
    assert model.sizes == (30_000, 20_000, 10_000, 3)
    assert (get_cluster_labels(df, model) == true_labels).all()
    assert model.inertia == pytest.approx(inertia(points, true_labels))


def test_points_are_distributed_and_block_size_does_not_affect_result(
    spark, monkeypatch
):
    df = make_points_df(spark, np.random.default_rng(6).normal(size=(300, 3))).coalesce(
        1
    )
    block_rdd = kmeans._build_block_rdd(df).unpersist()
    assert (
        max(block_rdd.map(lambda block: len(block.ids)).glom().map(sum).collect()) < 200
    )
    (baseline,) = kmeans.fit(df, [5])
    monkeypatch.setattr(kmeans, "BLOCK_POINTS", 7)
    assert kmeans.fit(df.repartition(3), [2, 5])[1].centres == pytest.approx(
        baseline.centres
    )


def test_empty_cluster_is_reinitialized(spark, monkeypatch):
    initial_centres = {(3, 0): np.array([[0.0], [15.0], [1000.0]])}
    monkeypatch.setattr(kmeans, "_initial_centres", lambda *_: initial_centres)
    df = make_points_df(spark, [[0], [1], [2], [10], [11], [30]])
    (model,) = kmeans.fit(df, [3])
    assert list(get_cluster_labels(df, model)) == [0, 0, 0, 1, 1, 2]


def test_k_must_be_below_distinct_point_count(spark):
    df = make_points_df(spark, [[0], [0], [0], [5], [5], [9]])
    assert [model.k for model in kmeans.fit(df, range(2, 6))] == [2]


@pytest.mark.parametrize("tile_points", [2, 9, 1000])
def test_silhouettes_are_exact_for_any_tile_size(spark, tile_points):
    rng = np.random.default_rng(5)
    points = np.vstack([rng.normal(size=(30, 4)), np.zeros((6, 4))])
    labelings = np.array(
        [rng.integers(0, 3, 36), np.zeros(36, int), [0] * 29 + [9] + [1, 1, 1, 2, 2, 2]]
    )
    df = make_points_df(spark, points, labels=labelings.T.tolist())
    actual = (
        compute_silhouette_scores(df, len(points), tile_points)
        .orderBy("grouping", "id")
        .toPandas()
    )
    expected = np.concatenate(
        [reference_silhouettes(points, labels) for labels in labelings]
    )
    assert actual.silhouette.to_numpy() == pytest.approx(expected)


def test_identical_municipalities_form_one_cluster_without_variance(spark):
    constant_cols = (
        lit(None if name == "media_idade" else 33.33).cast("double")
        for name in FEATURES
    )
    features_df = (
        spark.range(7).select("id", *constant_cols).toDF("id_municipio", *FEATURES)
    )
    identical_profiles = clusters.Profiles(features_df)
    members_df = identical_profiles.members(
        clusters.select_best_clustering(identical_profiles.candidates())
    )
    scores_df = identical_profiles.space.with_component_scores(members_df).drop(
        "id_municipio", *FEATURES
    )
    assert [row.asDict() for row in scores_df.distinct().collect()] == [
        dict.fromkeys(scores_df.columns, 0) | {"k": 1}
    ]


def test_principal_components_match_svd(spark, sample_folder, sample_points):
    _, singular_values, components = np.linalg.svd(sample_points, full_matrices=False)
    actual = profiles.principal_component_scores(spark, sample_folder)
    actual = actual.orderBy("id_municipio").toPandas()
    for i, component in enumerate(components[:2], start=1):
        signed_component = component * np.sign(component[np.abs(component).argmax()])
        variance_ratio = singular_values[i - 1] ** 2 / (singular_values**2).sum()
        assert actual[f"pc{i}"].to_numpy() == pytest.approx(
            sample_points @ signed_component
        )
        assert actual[f"variance_ratio{i}"].to_numpy() == pytest.approx(variance_ratio)


def test_every_k_converges_and_matches_reported_metrics(
    spark, sample_folder, sample_points, sample_clusters
):
    metrics = (
        profiles.cluster_count_selection(spark, sample_folder).toPandas().set_index("k")
    )
    assert list(metrics.index) == list(range(2, 11))
    assert metrics.inertia.is_monotonic_decreasing
    assert list(metrics.index[metrics.is_best]) == [metrics.silhouette.idxmax()]
    assert set(sample_clusters.k) == {metrics.silhouette.idxmax()}

    assigned_df = profiles.clusters_for_chosen_k(spark, sample_folder).orderBy(
        "id_municipio"
    )
    for k, rows in assigned_df.toPandas().groupby("k"):
        labels = rows.cluster.to_numpy()
        distances = squared_distances_to_means(sample_points, labels)
        sizes = np.bincount(labels)
        assert (distances.argmin(axis=1) == labels).all()
        assert len(sizes) == k and list(sizes) == sorted(sizes, reverse=True)
        assert (rows.cluster_size == sizes[labels]).all()
        assert rows.centre_distance.to_numpy() ** 2 == pytest.approx(
            distances.min(axis=1)
        )
        assert metrics.inertia[k] == pytest.approx(inertia(sample_points, labels))
        scores = reference_silhouettes(sample_points, labels)
        assert metrics.silhouette[k] == pytest.approx(scores.mean())


def test_cluster_summaries_match_assignments(spark, sample_folder, sample_clusters):
    features = run_sql(profiles_sql.MUNICIPALITY_FEATURES, sample_folder).to_pandas()
    members = features.merge(sample_clusters[["id_municipio", "cluster"]])

    summary = (
        profiles.cluster_profiles(spark, sample_folder).orderBy("cluster").toPandas()
    )
    means = members.groupby("cluster")[list(FEATURES)].mean()
    assert list(summary.qtd_municipios) == list(members.groupby("cluster").size())
    assert summary[list(FEATURES)].to_numpy() == pytest.approx(
        means.to_numpy(), abs=0.00501
    )

    actual_top = profiles.top_municipalities_per_cluster(spark, sample_folder)
    actual_top = actual_top.orderBy("cluster", "member_rank").toPandas()
    sort_cols = ["cluster", "total_notificacoes", "id_municipio"]
    expected_top = (
        members.sort_values(sort_cols, ascending=[True, False, True])
        .groupby("cluster")
        .head(10)
    )
    assert list(actual_top.id_municipio) == list(expected_top.id_municipio)


def test_explicit_k_overrides_automatic_selection(awkward, tmp_path):
    report = cluster_municipalities(awkward, str(tmp_path), k=12, top=1)
    assert report["sizes"].count() == report["largest_members"].count() == 12
    assert (
        report["sizes"].agg(F.sum("cluster_size")).first()[0]
        == report["features"].count()
    )
