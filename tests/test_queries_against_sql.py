"""Check that queries with a SQL equivalent return the same rows as DuckDB."""

import inspect

import pytest

from epiledger.operators import joins
from epiledger.queries import (
    cleaning,
    cleaning_sql,
    upkeep,
    upkeep_sql,
)
from tests.comparison import assert_matches_sql, run_sql


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(cleaning.csv_export_read, cleaning_sql.CSV_EXPORT_READ, id="csv"),
        pytest.param(
            cleaning.removed_duplicates_report,
            cleaning_sql.REMOVED_DUPLICATES_REPORT,
            id="removed",
        ),
        pytest.param(
            upkeep.joined_case_table, upkeep_sql.JOINED_CASE_TABLE, id="cases"
        ),
        pytest.param(upkeep.validated_insert, upkeep_sql.VALIDATED_INSERT, id="insert"),
        pytest.param(
            upkeep.change_audit_log, upkeep_sql.CHANGE_AUDIT_LOG, id="changes"
        ),
    ],
)
def test_query_matches_sql_with_auto_broadcast_disabled(
    spark, awkward_folder, settings, monkeypatch, query, statement
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(query(spark, awkward_folder), statement, awkward_folder)


def test_insert_audit_entries_have_row_images_and_unique_ids(spark, awkward_folder):
    audit_df = upkeep.insert_audit_log(spark, awkward_folder)
    statement = upkeep_sql.INSERT_AUDIT_ENTRIES
    assert_matches_sql(audit_df.drop("id_auditoria"), statement, awkward_folder)
    ids = [row.id_auditoria for row in audit_df.select("id_auditoria").collect()]
    assert len(set(ids)) == len(ids) and min(ids) > 0


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_approx_distinct_key_count_is_within_one_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact_counts = run_sql(cleaning_sql.DISTINCT_KEYS_PER_YEAR, folder).to_pylist()
    estimates = {
        row.nu_ano: row
        for row in cleaning.approx_duplicate_rate(spark, folder).collect()
    }
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        actual = estimates[expected["nu_ano"]]
        assert actual.total_rows == expected["total_rows"]
        assert actual.distinct_estimate == pytest.approx(
            expected["distinct_keys"], rel=0.01
        )
