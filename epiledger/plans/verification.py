"""Jobs that inspect a store without modifying it."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from epiledger.functions.weeks import STUDY_YEARS
from epiledger.operators import audit, defects, integrity
from epiledger.schema import (
    AUDIT,
    AUDITED_TABLES,
    CLINICAL,
    GEOGRAPHY,
    NOTIFICATIONS,
    Table,
)
from epiledger.session import limit_task_size
from epiledger.sources.outputs import Report, write_report, write_table
from epiledger.sources.tables import CaseTables, conform_to_schema

log = logging.getLogger(__name__)


def check_load(tables: CaseTables, folder: str) -> Report:
    """Write a single-row ``summary`` of a loaded store and a ``sample`` of five joined cases."""
    checks = {
        "summary": integrity.build_health_summary(tables),
        "sample": integrity.get_sample_cases(tables),
    }
    report = write_report(checks, folder)
    group_count = report["summary"].first().duplicate_groups
    log.info(
        "The store is %s: %d duplicate groups",
        "not clean" if group_count else "clean",
        group_count,
    )
    return report


def check_keys(tables: CaseTables, folder: str) -> Report:
    """Write the results of the foreign key (``orphans``) and ``primary_keys`` checks."""
    checks = {
        "orphans": integrity.find_orphan_keys(tables),
        "primary_keys": integrity.check_primary_keys(tables),
    }
    with limit_task_size(tables.spark, integrity.get_max_row_count(tables)):
        return write_report(checks, folder)


def write_insert_audit(tables: CaseTables, path: str) -> DataFrame:
    """Backfill an audit table with one insert entry per row, for tables loaded without auditing."""
    audit_entries = audit.insert_entries(
        {table: tables.read(table) for table in AUDITED_TABLES}
    )
    numbered = audit_entries.withColumn(
        "id_auditoria", monotonically_increasing_id() + 1
    )
    return write_table(conform_to_schema(numbered, AUDIT), path)


def report_quality(
    tables: CaseTables, folder: str, years: range = STUDY_YEARS
) -> Report:
    """Write the data quality report.

    It contains the notifications with defects (``affected``), the defect counts per year
    (``by_year``) and the number of onset weeks outside ``years`` (``phantom_weeks``).
    """
    flagged = defects.flag_defects(tables, years)
    affected = write_table(flagged.filter(~col("is_sound")), f"{folder}/affected")
    report_tables = {
        "by_year": defects.count_defects_by_year(affected, tables.notifications),
        "phantom_weeks": defects.count_out_of_range_weeks(affected),
    }
    report = write_report(report_tables, folder)
    log.info(
        "Onsets outside the study years fall in %d weeks",
        report["phantom_weeks"].first()[0],
    )
    return {"affected": affected, **report}


def restore(
    store: CaseTables,
    as_of: datetime,
    folder: str,
    tables: Sequence[Table] = (NOTIFICATIONS, CLINICAL, GEOGRAPHY),
) -> Report:
    """Write a copy of the tables with all updates and deletes after ``as_of`` rolled back.

    Previous values come only from the audit trail, and cases inserted later are retained. The
    output uses the Parquet table folder layout, with an ``entries_undone`` count on each row.
    """

    def restore_table(table: Table) -> DataFrame:
        reverted = audit.earlier_rows(store.read(AUDIT), table, as_of)
        unchanged = store.read(table).join(reverted, table.key, "left_anti")
        return reverted.union(unchanged.withColumn("entries_undone", lit(0)))

    outputs = write_report(
        {f"{table.title}.parquet": restore_table(table) for table in tables}, folder
    )
    return {table.title: df for table, df in zip(tables, outputs.values())}
