"""Repairs for inconsistent outcomes and death dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from epiledger.functions.cleaning import as_number
from epiledger.functions.evaluation import isolate_codegen
from epiledger.functions.labels import CURE, DEATHS, UNKNOWN_OUTCOME
from epiledger.operators.records import parse_field

# Maps each inconsistency's flag column to the name of its count column.
REPAIRS = {
    "death_without_date": "obito_sem_data",
    "cure_with_death": "cura_com_obito",
    "death_before_onset": "obito_antes_sintoma",
}
UNDATED_DEATH_FLAG = "left_undated"


def is_death_before_onset() -> Column:
    """Return whether a raw record's death date precedes symptom onset; never null."""
    return coalesce(parse_field("dt_obito") < parse_field("dt_sin_pri"), lit(False))


def repair_records(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Repair inconsistent raw values and add a flag column for each type of inconsistency.

    The outcome is set to unknown for a death with no death date or a cure with one. A death date
    before symptom onset is set to null. All three conditions are evaluated on the input, so a death
    dated before onset keeps its outcome, loses its date and is later rejected by the clinical
    rules. These records are flagged ``left_undated``; ``strict`` mode also sets their outcome to
    unknown so they can be loaded.
    """
    outcome = as_number(col("evolucao"))
    has_death_date = parse_field("dt_obito").isNotNull()
    flagged_df = raw_df.withColumns(
        {
            "death_without_date": coalesce(
                outcome.isin(*DEATHS) & ~has_death_date, lit(False)
            ),
            "cure_with_death": coalesce(has_death_date & (outcome == CURE), lit(False)),
            "death_before_onset": isolate_codegen(is_death_before_onset()),
        }
    )
    has_outcome_conflict = col("death_without_date") | col("cure_with_death")
    repaired_df = flagged_df.withColumns(
        {
            "evolucao": when(has_outcome_conflict, str(UNKNOWN_OUTCOME)).otherwise(
                col("evolucao")
            ),
            "dt_obito": when(~col("death_before_onset"), col("dt_obito")),
        }
    ).withColumn(
        UNDATED_DEATH_FLAG, coalesce(isolate_codegen(_is_undated_death()), lit(False))
    )
    if not strict:
        return repaired_df
    final_outcome = when(col(UNDATED_DEATH_FLAG), str(UNKNOWN_OUTCOME)).otherwise(
        col("evolucao")
    )
    return repaired_df.withColumn("evolucao", final_outcome)


def _is_undated_death() -> Column:
    return parse_field("evolucao").isin(*DEATHS) & parse_field("dt_obito").isNull()


def strict_outcome() -> Column:
    """Return a repaired record's outcome, or unknown if the repair left a death with no date."""
    return when(_is_undated_death(), UNKNOWN_OUTCOME).otherwise(parse_field("evolucao"))


def count_repairs(repaired_df: DataFrame) -> DataFrame:
    """Return one row with the count of each repair and of deaths that still have no date."""
    return repaired_df.agg(
        count("*").alias("total_rows"),
        *(count_if(flag).alias(name) for flag, name in REPAIRS.items()),
        count_if(greatest(*REPAIRS)).alias("rows_repaired"),
        count_if(UNDATED_DEATH_FLAG).alias("deaths_left_undated"),
    )
