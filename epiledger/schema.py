"""Schemas for the raw export, the input feeds and the store tables."""

from dataclasses import dataclass
from typing import NamedTuple


@dataclass(frozen=True)
class Table:
    """A table definition. The first ``key_size`` columns form the primary key.

    ``name`` is the table's name in the store and in SQL. ``title`` is its display name, used in
    reports and as the file name in a directory of Parquet tables. A ``bucketed`` table is stored
    bucketed and sorted by its first column, and partitioned by ``partitioned_by`` if set.
    """

    name: str
    ddl: str
    title: str = ""
    key_size: int = 1
    bucketed: bool = False
    partitioned_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_size]

    @property
    def values(self) -> list[str]:
        return self.columns[self.key_size :]


# The 37 notification form fields in file order, with their target types.
FORM = Table(
    "form",
    """tp_not int, id_agravo string, cs_suspeit string, dt_notific date, sem_not int, nu_ano int,
    sg_uf_not int, id_municip int, id_unidade string, dt_sin_pri date, sem_pri int,
    nu_idade_n string, cs_sexo string, cs_gestant int, cs_raca int, cs_escol_n int, sg_uf int,
    id_mn_resi int, id_pais int, nduplic_n int, in_vincula int, dt_invest date, id_ocupa_n string,
    classi_fin int, criterio int, tpautocto int, copaisinf int, comuninf int, doenca_tra int,
    evolucao int, dt_obito date, dt_encerra date, cs_flxret int, flxrecebi int, tp_sistema string,
    dt_digita date, arquivo_origem string""",
)
FORM_STRING_DDL = ", ".join(f"{name} string" for name in FORM.columns)

# Fields required to load a file; any other missing field is read as null.
REQUIRED_FIELDS = (
    "id_agravo",
    "dt_sin_pri",
    "dt_notific",
    "nu_ano",
    "nu_idade_n",
    "cs_sexo",
    "cs_gestant",
    "cs_raca",
    "sg_uf_not",
    "sg_uf",
    "id_municip",
    "id_mn_resi",
    "classi_fin",
    "evolucao",
)

# Maximum length, in characters, that the store accepts for each string field.
MAX_LENGTHS = {
    "cs_sexo": 1,
    "cs_suspeit": 1,
    "id_agravo": 10,
    "nu_idade_n": 10,
    "id_ocupa_n": 10,
    "id_unidade": 20,
    "tp_sistema": 20,
    "arquivo_origem": 50,
}

# There is no person identifier, so a case's natural key is disease, onset date, age, sex and both
# municipalities. FORM_KEY uses the form's column names and CASE_KEY uses the store's.
FORM_KEY = (
    "id_agravo",
    "dt_sin_pri",
    "nu_idade_n",
    "cs_sexo",
    "id_mn_resi",
    "id_municip",
)
CASE_KEY = (
    "id_agravo",
    "dt_sin_pri",
    "nu_idade_n",
    "cs_sexo",
    "id_municipio_resi",
    "id_municipio_not",
)

RAW_EXPORT = Table("raw_notifications", f"row_idx bigint, {FORM_STRING_DDL}")
EXPORT_LINES = Table(
    "export_lines", "file_name string, line_no bigint, line_text string", key_size=2
)
SUBMISSIONS = Table(
    "submissions",
    """submission_id bigint, received_at timestamp, cs_sexo string, nu_idade_n string,
    cs_gestant int, cs_raca int, cs_escolaridade int, id_agravo string, nu_ano int,
    dt_notificacao date, dt_sin_pri date, classi_fin int, evolucao int, id_municipio_resi bigint,
    id_municipio_not bigint""",
)
CASE_CHANGES = Table(
    "case_changes",
    """change_id bigint, changed_at timestamp, usuario_db string, change_kind string,
    id_notificacao bigint, dt_encerramento date, dt_obito date, classi_fin int, criterio int,
    evolucao int, id_municipio_not bigint, id_municipio_resi bigint, id_municipio_inf bigint""",
)

STATES = Table("tb_uf", "id_uf bigint, sg_uf string, nm_uf string", "states")
MUNICIPALITIES = Table(
    "tb_municipio",
    "id_municipio bigint, id_uf bigint, nm_municipio string, id_regional bigint",
    "municipalities",
)
HEALTH_UNITS = Table(
    "tb_unidade_saude",
    "id_cnes string, id_municipio bigint, nm_unidade string, tp_unidade string",
    "health_units",
)
OCCUPATIONS = Table("tb_ocupacao", "id_cbo string, nm_ocupacao string", "occupations")
DISEASES = Table("tb_agravo", "id_cid string, nm_agravo string", "diseases")
COUNTRIES = Table("tb_pais", "id_pais bigint, nm_pais string", "countries")

PATIENTS = Table(
    "tb_paciente",
    """id_paciente bigint, id_cbo string, cs_sexo string, nu_idade_n string, idade_anos int,
    cs_gestant int, cs_raca int, cs_escolaridade int""",
    "patients",
    bucketed=True,
)
NOTIFICATIONS = Table(
    "tb_notificacao",
    """id_notificacao bigint, id_paciente bigint, id_agravo string, id_cnes_not string,
    dt_notificacao date, sem_notificacao int, nu_ano int, tp_notificacao int, cs_suspeito string""",
    "notifications",
    bucketed=True,
    partitioned_by="nu_ano",
)
CLINICAL = Table(
    "tb_dados_clinicos",
    """id_notificacao bigint, dt_sin_pri date, sem_pri int, dt_investigacao date,
    dt_encerramento date, dt_obito date, classi_fin int, criterio int, doenca_trabalho int,
    evolucao int""",
    "clinical_data",
    bucketed=True,
)
GEOGRAPHY = Table(
    "tb_geografia_epidemiologica",
    """id_notificacao bigint, id_municipio_not bigint, id_municipio_resi bigint,
    id_municipio_inf bigint, id_pais_resi bigint, id_pais_inf bigint, tp_autoctonia int""",
    "case_geography",
    bucketed=True,
)
TRACEABILITY = Table(
    "tb_sistema_rastreabilidade",
    """id_notificacao bigint, dt_digitacao date, nduplic_n int, in_vincula int, cs_flxret int,
    flxrecebi int, tp_sistema string, arquivo_origem string, load_name string, row_idx bigint""",
    "traceability",
    bucketed=True,
)
AUDIT = Table(
    "tb_auditoria",
    """id_auditoria bigint, nome_tabela string, row_key bigint, id_registro bigint,
    tipo_operacao string, dados_antigos string, dados_novos string, columns_changed int,
    change_id bigint, usuario_db string, dt_auditoria timestamp""",
    "audit",
)

LOOKUP_TABLES = (STATES, MUNICIPALITIES, DISEASES, COUNTRIES)

# Tables read by the analyses; a directory of Parquet tables must contain all of them.
ANALYSIS_TABLES = (NOTIFICATIONS, PATIENTS, CLINICAL, GEOGRAPHY, *LOOKUP_TABLES)
STORE_TABLES = (*ANALYSIS_TABLES, HEALTH_UNITS, OCCUPATIONS, TRACEABILITY, AUDIT)
AUDITED_TABLES = (PATIENTS, NOTIFICATIONS, CLINICAL, GEOGRAPHY)

# Maps store column names to form field names where they differ.
FORM_COLUMN_MAPPING = {
    "id_cbo": "id_ocupa_n",
    "cs_escolaridade": "cs_escol_n",
    "id_cnes_not": "id_unidade",
    "dt_notificacao": "dt_notific",
    "sem_notificacao": "sem_not",
    "tp_notificacao": "tp_not",
    "cs_suspeito": "cs_suspeit",
    "dt_investigacao": "dt_invest",
    "dt_encerramento": "dt_encerra",
    "doenca_trabalho": "doenca_tra",
    "id_municipio_not": "id_municip",
    "id_municipio_resi": "id_mn_resi",
    "id_municipio_inf": "comuninf",
    "id_pais_resi": "id_pais",
    "id_pais_inf": "copaisinf",
    "tp_autoctonia": "tpautocto",
    "dt_digitacao": "dt_digita",
}


class ForeignKey(NamedTuple):
    """A column that references the primary key of ``target``."""

    table: Table
    column: str
    target: Table


FOREIGN_KEYS = (
    ForeignKey(MUNICIPALITIES, "id_uf", STATES),
    ForeignKey(HEALTH_UNITS, "id_municipio", MUNICIPALITIES),
    ForeignKey(PATIENTS, "id_cbo", OCCUPATIONS),
    ForeignKey(NOTIFICATIONS, "id_paciente", PATIENTS),
    ForeignKey(NOTIFICATIONS, "id_agravo", DISEASES),
    ForeignKey(NOTIFICATIONS, "id_cnes_not", HEALTH_UNITS),
    ForeignKey(CLINICAL, "id_notificacao", NOTIFICATIONS),
    ForeignKey(GEOGRAPHY, "id_notificacao", NOTIFICATIONS),
    ForeignKey(GEOGRAPHY, "id_municipio_not", MUNICIPALITIES),
    ForeignKey(GEOGRAPHY, "id_municipio_resi", MUNICIPALITIES),
    ForeignKey(GEOGRAPHY, "id_municipio_inf", MUNICIPALITIES),
    ForeignKey(GEOGRAPHY, "id_pais_resi", COUNTRIES),
    ForeignKey(GEOGRAPHY, "id_pais_inf", COUNTRIES),
    ForeignKey(TRACEABILITY, "id_notificacao", NOTIFICATIONS),
)
