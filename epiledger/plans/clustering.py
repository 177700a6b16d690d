"""Municipality clustering job, from case tables to output tables."""

import logging

from epiledger.operators import clusters
from epiledger.operators.features import summarize_features
from epiledger.sources.outputs import Report, write_report, write_table
from epiledger.sources.scratch import scratch_scope
from epiledger.sources.tables import CaseTables

log = logging.getLogger(__name__)


def cluster_municipalities(
    tables: CaseTables, output_dir: str, k: int | None = None, top: int = 10
) -> Report:
    """Cluster municipalities by profile and write the ``assignment`` and supporting tables.

    Uses ``k`` clusters if given, otherwise the cluster count with the best silhouette score.
    """
    with scratch_scope(tables.spark):
        profiles = clusters.Profiles.of(tables)
        candidates = profiles.candidates(sorted({*clusters.CANDIDATE_KS, k} - {None}))
        eligible = [
            candidate for candidate in candidates if k in (None, candidate.clustering.k)
        ]
        if k is not None and not eligible:
            raise ValueError(
                f"{k} clusters need more than {k} distinct municipality profiles."
            )
        best_clustering = clusters.select_best_clustering(eligible)

        scored = profiles.space.with_component_scores(profiles.members(best_clustering))
        assignment = write_table(scored, f"{output_dir}/assignment")
        supporting_tables = {
            "feature_summary": summarize_features(profiles.features),
            "features": profiles.features,
            "selection": profiles.selection(candidates),
            "sizes": clusters.sizes(assignment),
            "profiles": clusters.compute_cluster_means(assignment),
            "largest_members": clusters.largest_members(assignment, top),
        }
        report = write_report(supporting_tables, output_dir)
    explained_variance = " and ".join(
        f"{ratio:.1%}" for _, ratio in profiles.space.components()
    )
    log.info(
        "%d clusters; the two components explain %s of the variance",
        best_clustering.k,
        explained_variance,
    )
    return {"assignment": assignment, **report}
