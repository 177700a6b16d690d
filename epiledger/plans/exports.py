"""Standalone jobs for individual load steps, used to inspect an export before loading it."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epiledger.operators import dimensions, duplicates
from epiledger.operators.cases import RESIDENCE_COLUMN
from epiledger.operators.records import parse_fields
from epiledger.operators.repair import repair_records
from epiledger.operators.rules import repair_and_validate
from epiledger.operators.states import count_cases_by_state_year
from epiledger.plans.load import loadable_records
from epiledger.schema import FORM, MUNICIPALITIES, RAW_EXPORT, STATES, Table
from epiledger.session import limit_task_size
from epiledger.sources import csv_export
from epiledger.sources.outputs import Report, write_csv, write_split, write_table
from epiledger.sources.scratch import materialize, scratch_scope
from epiledger.sources.store import Store
from epiledger.sources.tables import CaseTables, FrameTables

log = logging.getLogger(__name__)


def convert_csv(lines: DataFrame, output_dir: str, any_case: bool = False) -> Report:
    """Parse CSV lines into an all-string ``records`` table; malformed lines go to ``quarantine``."""
    records = csv_export.read_records(lines, any_case)
    return write_split(
        records, col("status") == csv_export.OK, output_dir, "records", "quarantine"
    )


def validate_export(raw: DataFrame, output_dir: str) -> Report:
    """Repair and validate an export, splitting it into ``accepted`` and ``quarantine`` tables.

    Quarantined records list every blocking rule they violate. Warnings are non-blocking.
    """
    validated = repair_and_validate(raw).select(
        *RAW_EXPORT.columns, "broken_rules", "warnings"
    )
    return write_split(
        validated, col("broken_rules").isNull(), output_dir, "accepted", "quarantine"
    )


def deduplicate(raw: DataFrame, path: str) -> DataFrame:
    """Write the best record for each notification, unmodified, and return the written table."""
    with limit_task_size(raw.sparkSession, raw.count()):
        return write_table(duplicates.deduplicate_records(raw), path)


def report_removed_duplicates(raw: DataFrame, path: str) -> DataFrame:
    """Write the records removed by deduplication to CSV, group key first, and return them."""
    input_count = raw.count()
    with limit_task_size(raw.sparkSession, input_count):
        candidates = materialize(duplicates.find_duplicate_candidates(raw))
        best_records = duplicates.best_records(candidates)
        removed = materialize(
            duplicates.removed_records(repair_records(candidates), best_records)
        )
    write_csv(removed, path)
    removed_count = removed.count()
    log.info(
        "Records: %d before, %d removed, %d after",
        input_count,
        removed_count,
        input_count - removed_count,
    )
    return removed


def insert_missing_dimension_codes(
    raw: DataFrame, store: Store, tables: Sequence[Table] = dimensions.DIMENSIONS
) -> None:
    """Append an export's new codes to the dimension tables, leaving existing rows unchanged."""
    with scratch_scope(store.spark):
        store.commit(append=dimensions.missing_rows(raw, store, tables))


def preview_state_years(raw: DataFrame, lookups: CaseTables) -> DataFrame:
    """Return the case counts by state and year that loading the export would produce (dry run)."""
    new_municipalities = dimensions.missing_rows(raw, lookups, [MUNICIPALITIES])[
        MUNICIPALITIES
    ]
    extended_lookups = FrameTables(
        {
            STATES: lookups.states,
            MUNICIPALITIES: lookups.municipalities.union(new_municipalities),
        }
    )
    records = loadable_records(raw, *parse_fields("id_mn_resi", "nu_ano", "classi_fin"))
    cases = records.filter(~col("blocked")).withColumnRenamed(
        "id_mn_resi", RESIDENCE_COLUMN
    )
    return count_cases_by_state_year(cases, extended_lookups)
