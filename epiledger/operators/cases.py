"""Joins that denormalise the case tables.

The satellite tables join on the unique notification id, so those joins have no key skew. Patient
ids can be skewed, so hot keys are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from epiledger.operators.joins import join_lookup
from epiledger.schema import CASE_KEY
from epiledger.sources.tables import CaseTables

RESIDENCE_COLUMN = "id_municipio_resi"

WIDE_COLUMNS = (
    "id_notificacao",
    "id_paciente",
    "id_agravo",
    "dt_notificacao",
    "nu_ano",
    "cs_sexo",
    "idade_anos",
    "cs_gestant",
    "cs_raca",
    "dt_sin_pri",
    "dt_obito",
    "classi_fin",
    "evolucao",
    "id_municipio_not",
    "id_municipio_resi",
)


def join_clinical_cases(tables: CaseTables) -> DataFrame:
    """Join notifications to their clinical row."""
    return tables.notifications.join(tables.clinical, "id_notificacao")


def join_cases_with_geography(tables: CaseTables) -> DataFrame:
    """Join notifications to their clinical and geography rows."""
    return join_clinical_cases(tables).join(tables.geography, "id_notificacao")


def with_patients(
    cases: DataFrame, tables: CaseTables, how: str = "inner"
) -> DataFrame:
    """Add the patient columns and ``has_patient`` to rows derived from notifications."""
    return join_lookup(
        cases,
        tables.patients.withColumn("has_patient", lit(True)),
        "id_paciente",
        how,
        spread_by="id_notificacao",
        sizes_from=tables.notifications,
    )


def join_cases_with_patients(tables: CaseTables) -> DataFrame:
    """Join notifications to their clinical and patient rows."""
    return with_patients(join_clinical_cases(tables), tables)


def join_complete_cases(tables: CaseTables) -> DataFrame:
    """Inner join all four case tables."""
    return with_patients(join_cases_with_geography(tables), tables)


def case_key() -> Column:
    """Return the composite key as a struct, whose fields compare with null-safe equality."""
    return struct(*CASE_KEY).alias("case_key")


def get_residence_lookup(tables: CaseTables) -> DataFrame:
    """Return the municipality lookup with its id aliased to the residence join key."""
    return tables.municipalities.select(
        col("id_municipio").alias(RESIDENCE_COLUMN), "nm_municipio", "id_uf"
    )


def with_residence(per_municipality: DataFrame, tables: CaseTables) -> DataFrame:
    """Add municipality name and state to counts by residence, dropping unmatched rows."""
    states = tables.states.select("id_uf", "sg_uf")
    return per_municipality.join(
        get_residence_lookup(tables).join(states, "id_uf"), RESIDENCE_COLUMN
    )


def count_by_state(
    cases: DataFrame, tables: CaseTables, keys: Sequence[str], **counts: Column
) -> DataFrame:
    """Aggregate ``counts`` by state of residence and ``keys``, for cases joined to geography.

    Cases are pre-aggregated by municipality before the lookup join, so a city with a large share
    of all cases doesn't skew it.
    """
    per_municipality = cases.groupBy(RESIDENCE_COLUMN, *keys).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        with_residence(per_municipality, tables)
        .groupBy("sg_uf", *keys)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def build_wide_cases(tables: CaseTables) -> DataFrame:
    """Build one wide row per complete case, with municipality and state of residence if known."""
    cases = join_complete_cases(tables)
    for lookup, join_key in (
        (get_residence_lookup(tables), RESIDENCE_COLUMN),
        (tables.states, "id_uf"),
    ):
        cases = join_lookup(cases, lookup, join_key, spread_by="id_notificacao")
    return cases.select(*WIDE_COLUMNS, "nm_municipio", "sg_uf")
