"""Data quality checks for defects that exclude a stored notification from some analyses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, greatest, lit

from epiledger.functions import weeks
from epiledger.operators.cases import (
    RESIDENCE_COLUMN,
    get_residence_lookup,
    with_patients,
)
from epiledger.operators.joins import join_lookup
from epiledger.sources.tables import CaseTables

DEFECT_FLAGS = (
    "without_patient",
    "without_clinical",
    "without_geography",
    "onset_missing",
    "onset_outside",
    "week_corrupt",
    "without_state",
)


def flag_defects(tables: CaseTables, years: range = weeks.STUDY_YEARS) -> DataFrame:
    """Return every notification with its year, onset date, defect flags and ``is_sound``."""
    cases = tables.notifications
    for flag, df in (
        ("has_clinical", tables.clinical),
        ("has_geography", tables.geography),
    ):
        cases = cases.join(df.withColumn(flag, lit(True)), "id_notificacao", "left")
    valid_residences = get_residence_lookup(tables).join(
        tables.states, "id_uf", "left_semi"
    )
    cases = join_lookup(
        with_patients(cases, tables, "left"),
        valid_residences.select(RESIDENCE_COLUMN, lit(True).alias("has_state")),
        RESIDENCE_COLUMN,
        spread_by="id_notificacao",
        sizes_from=tables.geography,
    )

    has_clinical, has_geography = (
        col(name).isNotNull() for name in ("has_clinical", "has_geography")
    )
    onset = col("dt_sin_pri")
    week = weeks.week_number(col("sem_pri"))
    flags = {
        "without_patient": col("has_patient").isNull(),
        "without_clinical": ~has_clinical,
        "without_geography": ~has_geography,
        "onset_missing": has_clinical & onset.isNull(),
        "onset_outside": onset.isNotNull() & ~weeks.within_years(onset, years),
        "week_corrupt": has_clinical & ~week.between(1, 53).eqNullSafe(True),
        "without_state": has_geography & col("has_state").isNull(),
    }
    flagged = cases.withColumns(flags).select(
        "id_notificacao", "nu_ano", "dt_sin_pri", *DEFECT_FLAGS
    )
    return flagged.withColumn("is_sound", ~greatest(*DEFECT_FLAGS))


def count_defects_by_year(
    defective_cases: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Count notifications, each defect and defect-free cases per reported year, including null."""
    notification_years = notifications.select("nu_ano", lit(True).alias("counted"))
    total = count("counted")
    return (
        notification_years.unionByName(defective_cases, allowMissingColumns=True)
        .groupBy("nu_ano")
        .agg(
            total.alias("total_notificacoes"),
            *(count_if(name).alias(name) for name in DEFECT_FLAGS),
            (total - count("is_sound")).alias("sound_cases"),
        )
    )


def count_out_of_range_weeks(defective_cases: DataFrame) -> DataFrame:
    """Return a single row counting the distinct weeks with onsets outside the study years."""
    week = weeks.monday_of(col("dt_sin_pri"))
    return defective_cases.filter("onset_outside").agg(
        count_distinct(week).alias("weeks_outside")
    )
