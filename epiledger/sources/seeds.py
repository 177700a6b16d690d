"""Seed data for the lookup tables of a new Brazilian arbovirus notification store."""

from pyspark.sql import DataFrame, SparkSession

from epiledger.schema import COUNTRIES, DISEASES, STATES, Table

# Brazilian federative units, keyed by their official two-digit code.
STATE_ROWS = (
    (11, "RO", "Rondônia"),
    (12, "AC", "Acre"),
    (13, "AM", "Amazonas"),
    (14, "RR", "Roraima"),
    (15, "PA", "Pará"),
    (16, "AP", "Amapá"),
    (17, "TO", "Tocantins"),
    (21, "MA", "Maranhão"),
    (22, "PI", "Piauí"),
    (23, "CE", "Ceará"),
    (24, "RN", "Rio Grande do Norte"),
    (25, "PB", "Paraíba"),
    (26, "PE", "Pernambuco"),
    (27, "AL", "Alagoas"),
    (28, "SE", "Sergipe"),
    (29, "BA", "Bahia"),
    (31, "MG", "Minas Gerais"),
    (32, "ES", "Espírito Santo"),
    (33, "RJ", "Rio de Janeiro"),
    (35, "SP", "São Paulo"),
    (41, "PR", "Paraná"),
    (42, "SC", "Santa Catarina"),
    (43, "RS", "Rio Grande do Sul"),
    (50, "MS", "Mato Grosso do Sul"),
    (51, "MT", "Mato Grosso"),
    (52, "GO", "Goiás"),
    (53, "DF", "Distrito Federal"),
)

# ICD-10 codes for arboviral diseases, including every variant used on the forms.
DISEASE_ROWS = (
    ("A90", "Dengue clássica"),
    ("A91", "Febre hemorrágica devida ao vírus da dengue"),
    ("A92", "Febre pelo vírus Zika"),
    ("A92.", "Febre pelo vírus Zika"),
    ("A920", "Doença pelo vírus Chikungunya"),
    ("A928", "Febre pelo vírus Zika"),
)

# Country codes used on the notification form.
COUNTRY_ROWS = (
    (1, "Brasil"),
    (31, "Argentina"),
    (32, "Bolívia"),
    (42, "Colômbia"),
    (63, "Estados Unidos"),
    (99, "Ignorado"),
)

SEED_ROWS = {STATES: STATE_ROWS, DISEASES: DISEASE_ROWS, COUNTRIES: COUNTRY_ROWS}


def default_lookups(spark: SparkSession) -> dict[Table, DataFrame]:
    """Return the built-in state, disease and country lookup tables."""
    return {
        table: spark.createDataFrame(rows, table.ddl)
        for table, rows in SEED_ROWS.items()
    }
