"""Streaming jobs that update the stored cases and their KPIs.

Each micro-batch runs through the same job as a batch load, so both follow the same rules.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from epiledger.operators.indicators import headline_figures
from epiledger.plans import maintenance
from epiledger.plans.kpi import KPI_SNAPSHOT
from epiledger.sources.store import Store
from epiledger.streaming import sink


def insert_submissions(
    submissions: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Insert incoming submissions, checking each against the store and all earlier inserts."""

    def write_batch(batch_df, current_store, state):
        maintenance.index_case_keys(current_store)
        maintenance.insert_submissions(batch_df, current_store, state)

    return sink.start(submissions, store, "submissions", write_batch, "append", every)


def apply_changes(
    changes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Apply incoming corrections and deletions, which may be late, duplicated or out of order."""
    return sink.start(
        changes, store, "changes", maintenance.apply_changes, "append", every
    )


def track_kpis(
    notifications: DataFrame,
    clinical: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the KPI snapshot after each micro-batch, using running counts from both streams."""

    def write_batch(batch_df, current_store, state):
        current_store.commit(replace={KPI_SNAPSHOT: batch_df}, state=state)

    kpis_df = headline_figures(notifications, clinical)
    return sink.start(
        kpis_df, store, "headline_figures", write_batch, "complete", every
    )
