"""Streaming jobs over raw export records. Late-arriving records are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from epiledger.functions.evaluation import prevent_filter_pushdown
from epiledger.functions.weeks import STUDY_YEARS, monday_of, within_years
from epiledger.operators.cases import RESIDENCE_COLUMN, with_residence
from epiledger.operators.duplicates import get_best_full_records, group_key
from epiledger.operators.records import parse_field, with_parsed_fields
from epiledger.operators.rules import repair_and_validate
from epiledger.schema import FORM, FORM_STRING_DDL, FORM_KEY, Table
from epiledger.sources.scratch import materialize
from epiledger.sources.store import Store
from epiledger.streaming import sink

ACCEPTED_RECORDS = Table(
    "accepted_records", f"row_idx bigint, {FORM.ddl}, idade_anos int"
)
QUARANTINED_RECORDS = Table(
    "quarantined_records", f"row_idx bigint, broken_rules string, {FORM_STRING_DDL}"
)
BEST_RECORDS = Table(
    "best_records",
    "".join(f"key_{name} string, " for name in FORM_KEY)
    + f"row_idx bigint, flagged boolean, completeness int, group_size bigint, {FORM_STRING_DDL}",
    key_size=len(FORM_KEY),
)
WEEKLY_STATE_CASES = Table(
    "weekly_state_cases",
    "sg_uf string, ds date, reports bigint, total_casos bigint",
    key_size=2,
)
WEEKLY_MUNICIPALITY_REPORTS = Table(
    "weekly_town_reports",
    f"{RESIDENCE_COLUMN} bigint, ds date, reports bigint",
    key_size=2,
)


def ingest(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append valid records repaired and typed; quarantine the rest as is with their violations."""

    def write_batch(batch_df, current_store, state):
        is_invalid = col("broken_rules").isNotNull()
        accepted_df = with_parsed_fields(
            repair_and_validate(batch_df).filter(~is_invalid), "idade_anos"
        )
        quarantined_df = (
            repair_and_validate(batch_df.withColumn("text", struct(*FORM.columns)))
            .filter(is_invalid)
            .select("row_idx", "broken_rules", "text.*")
        )
        current_store.commit(
            append={ACCEPTED_RECORDS: accepted_df, QUARANTINED_RECORDS: quarantined_df},
            state=state,
        )

    return sink.start(records, store, "ingest", write_batch, "append", every)


def deduplicate(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Keep the best record per notification. Each micro-batch upserts only the affected groups."""

    def write_batch(batch_df, current_store, state):
        # Table keys can't be null, so use the empty string, which already counts as missing.
        key_columns = {
            f"key_{name}": coalesce(f"group_key.{name}", lit("")) for name in FORM_KEY
        }
        current_store.commit(
            merge={BEST_RECORDS: batch_df.withColumns(key_columns)}, state=state
        )

    best_records_df = get_best_full_records(records)
    return sink.start(
        best_records_df, store, "deduplicate", write_batch, "update", every
    )


def count_weekly_cases(
    records: DataFrame,
    store: Store,
    every: str | None = None,
    years: range = STUDY_YEARS,
) -> StreamingQuery:
    """Maintain report counts and distinct case counts per state and onset week.

    Streaming ``dropDuplicates`` would shuffle all duplicates of a key to one task, whereas an
    aggregation reduces them before the shuffle. The query therefore aggregates per key as well as
    per week, and treats a key as new if its first micro-batch is also its latest. Running counts
    are per municipality, and only each micro-batch's increments are joined to the lookup tables.
    """
    parsed_df = records.select(
        group_key(),
        parse_field("dt_sin_pri"),
        parse_field("id_mn_resi").alias(RESIDENCE_COLUMN),
    )
    filtered_df = (
        prevent_filter_pushdown(parsed_df, "dt_sin_pri", RESIDENCE_COLUMN)
        .filter(
            within_years(col("dt_sin_pri"), years) & col(RESIDENCE_COLUMN).isNotNull()
        )
        .withColumns(
            {"ds": monday_of(col("dt_sin_pri")), "batch_time": current_timestamp()}
        )
    )
    weekly_key = WEEKLY_MUNICIPALITY_REPORTS.key
    running_counts_df = filtered_df.groupingSets(
        [[*weekly_key, "group_key"], weekly_key], *weekly_key, "group_key"
    ).agg(
        count("*").alias("reports"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )

    def write_batch(batch_df, current_store, state):
        is_weekly_total = col("group_key").isNull()
        municipality_counts_df = materialize(
            batch_df.groupBy(*weekly_key).agg(
                F.max(when(is_weekly_total, col("reports"))).alias("reports"),
                count_if(~is_weekly_total & col("is_new")).alias("new_cases"),
            )
        )
        upserts = {
            WEEKLY_MUNICIPALITY_REPORTS: municipality_counts_df,
            WEEKLY_STATE_CASES: _compute_updated_state_weeks(
                municipality_counts_df, current_store
            ),
        }
        current_store.commit(merge=upserts, state=state)

    return sink.start(
        running_counts_df, store, "weekly_cases", write_batch, "update", every
    )


def _compute_updated_state_weeks(
    municipality_counts_df: DataFrame, store: Store
) -> DataFrame:
    """Return weekly state totals updated with a micro-batch's per-municipality increments."""
    previous_counts_df = store.read(WEEKLY_MUNICIPALITY_REPORTS).withColumnRenamed(
        "reports", "counted"
    )
    increments_df = (
        with_residence(
            municipality_counts_df.join(
                previous_counts_df, WEEKLY_MUNICIPALITY_REPORTS.key, "left"
            ),
            store,
        )
        .groupBy(*WEEKLY_STATE_CASES.key)
        .agg(
            F.sum(col("reports") - zeroifnull("counted")).alias("new_reports"),
            F.sum("new_cases").alias("new_cases"),
        )
    )
    return increments_df.join(
        store.read(WEEKLY_STATE_CASES), WEEKLY_STATE_CASES.key, "left"
    ).withColumns(
        {
            "reports": zeroifnull("reports") + col("new_reports"),
            "total_casos": zeroifnull("total_casos") + col("new_cases"),
        }
    )
