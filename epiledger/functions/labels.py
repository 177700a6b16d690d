"""Code-to-label mappings for the notification form, and predicates used in case counts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

NOT_INFORMED = "Não Informado"

# Display labels for charts and reports, keyed by code.
RACES = {1: "Branca", 2: "Preta", 3: "Amarela", 4: "Parda", 5: "Indígena"}
SEXES = {"M": "Masculino", "F": "Feminino"}
PREGNANCY = {
    1: "1º trim",
    2: "2º trim",
    3: "3º trim",
    4: "Ignorada",
    5: "Não",
    6: "Não se aplica",
}
TRIMESTERS = {1: "1º Trimestre", 2: "2º Trimestre", 3: "3º Trimestre"}
OUTCOMES = {
    0: "Em investigação",
    1: "Cura",
    2: "Óbito pelo agravo",
    3: "Óbito outra causa",
}
CLASSIFICATIONS = {
    0: "Descartado",
    1: "Confirmado",
    2: "Em investigação",
    8: "Inconclusivo",
}

# The classi_fin, evolucao and cs_gestant codes referenced by rules and aggregations.
DISCARDED, CONFIRMED = 0, 1
CURE = 1
DEATH_BY_DISEASE = 2
DEATH_BY_OTHER_CAUSE = 3
UNKNOWN_OUTCOME = 9
DEATHS = (DEATH_BY_DISEASE, DEATH_BY_OTHER_CAUSE)
TRIMESTER_UNKNOWN, PREGNANCY_NOT_APPLICABLE = 4, 6


def lookup_label(
    code: Column, labels: Mapping, default: str | None = NOT_INFORMED
) -> Column:
    """Map a code to its label, falling back to ``default`` for null and unmapped codes."""
    return coalesce(
        *(when(code == key, label) for key, label in labels.items()), lit(default)
    )


def is_confirmed() -> Column:
    """Check whether the case's final classification is confirmed."""
    return col("classi_fin") == CONFIRMED


def died_of_disease() -> Column:
    """Check whether the outcome is death from the disease, regardless of classification."""
    return col("evolucao") == DEATH_BY_DISEASE


def is_female() -> Column:
    """Check whether the patient's sex is exactly 'F'."""
    return col("cs_sexo") == "F"


def in_trimester() -> Column:
    """Check whether the pregnancy code specifies a trimester, indicating congenital risk."""
    return col("cs_gestant").isin(*TRIMESTERS)
