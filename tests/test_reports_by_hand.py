"""Test each report family on a small synthetic dataset against hand-computed rows and types."""

from datetime import date

import pytest

from epiledger import schema
from epiledger.queries import exploration, profiles, seasons, surveillance, upkeep
from tests.made_up import write_folder

CASE_FIELDS = (
    "id_municipio_resi",
    "nu_ano",
    "dt_sin_pri",
    "sem_pri",
    "classi_fin",
    "evolucao",
    "cs_sexo",
    "idade_anos",
    "cs_gestant",
)
NEW_YEAR = date(2021, 1, 1)
LATER = date(2021, 1, 17)
CASES = [
    (10, 2021, NEW_YEAR, 202053, 1, 2, "F", 25, 1),
    (10, 2021, NEW_YEAR, 202053, 1, 1, "F", 29, 4),
    (10, 2021, NEW_YEAR, 202053, 1, 1, "M", 4, 1),
    *[(10, 2021, LATER, 2, 0, 1, "M", 30, None)] * 6,
    (10, 2021, LATER, 2, 8, 2, "F", None, 1),
    (20, 2020, date(1950, 1, 1), 54, 1, None, "f", None, 2),
    (30, None, None, None, 1, None, "M", 5, None),
]

RECORD_FIELDS = (
    "dt_sin_pri",
    "sg_uf_not",
    "classi_fin",
    "cs_raca",
    "nu_idade_n",
    "cs_sexo",
    "cs_gestant",
)
RECORDS = [
    ("2020-01-05", "1", "1", "1", "4010", "F", "1"),
    ("2020-01-05", "1", "1", "NA", "4010", "F", "1"),
    ("06/01/2020", "1", "0", "9", "4020", "F", "6"),
    ("20200107", "1.0", "1", "2", "4022", "F", "NA"),
    ("2020-01-08", "1", "5", "3", "4024", "M", "2"),
    ("2020-04-01", "1", "8", "4", "4090", "F", "3"),
    ("2020-04-02", "99", "2", None, "4121", "f", "3"),
    ("2017-12-31", "1", "1", "1", "4030", "F", "1"),
]

EXPECTED = {
    surveillance.cases_by_state_year: (
        "string int bigint bigint",
        [("AA", 2021, 10, 3), ("BB", 2020, 1, 1)],
    ),
    surveillance.epidemiological_summary: (
        "string int bigint bigint bigint bigint double",
        [
            ("AA", 2020, 0, 0, 0, 0, None),
            ("AA", 2021, 10, 3, 6, 2, 33.33),
            ("BB", 2020, 1, 1, 0, 0, 0.0),
            ("BB", 2021, 0, 0, 0, 0, None),
        ],
    ),
    surveillance.state_year_heatmap: (
        "string int bigint bigint int",
        [
            ("AA", 2020, 0, 3, 1),
            ("AA", 2021, 3, 3, 1),
            ("BB", 2020, 1, 1, 2),
            ("BB", 2021, 0, 1, 2),
        ],
    ),
    surveillance.weekly_cases_reported: (
        "int int string bigint bigint",
        [
            (2020, 54, "54", 1, 1),
            (2021, 2, "2", 7, 0),
            (2021, 202053, "2020 - Sem 53", 3, 3),
            (None, None, None, 1, 1),
        ],
    ),
    surveillance.mirrored_age_pyramid: (
        "int string bigint bigint bigint",
        [
            (1, "0-4 anos", 1, -1, 0),
            (2, "05-09 anos", 1, -1, 0),
            (4, "20-29 anos", 0, 0, 2),
            (9, "Ignorado", 0, 0, 0),
        ],
    ),
    surveillance.pregnancy_surveillance: (
        "int int boolean string bigint bigint",
        [(2021, 1, True, "1º Trimestre", 2, 1), (2021, 4, False, None, 1, 1)],
    ),
    upkeep.kpi_snapshot_refresh: (
        "bigint bigint bigint double double",
        [(13, 5, 2, 20.0, 20.0)],
    ),
    upkeep.foreign_key_orphans: (
        "string string string bigint",
        [
            ("case_geography", "id_municipio_resi", "30", 1),
            ("notifications", "id_paciente", "7", 1),
        ],
    ),
    upkeep.store_quality_report: (
        "int" + " bigint" * 9,
        [
            (2020, 1, 0, 0, 0, 0, 1, 1, 0, 0),
            (2021, 11, 1, 1, 1, 0, 0, 0, 0, 10),
            (None, 1, 0, 0, 0, 1, 0, 1, 1, 0),
        ],
    ),
    upkeep.stored_duplicate_cleanup: (
        "bigint string bigint int bigint",
        [
            (1, "kept", 1, 9, 0),
            (2, "deleted", 1, 9, 3),
            (4, "kept", 4, 8, 0),
            *((case_id, "deleted", 4, 8, 3) for case_id in range(5, 10)),
            *((case_id, "untouched", None, None, 0) for case_id in (3, 10, 11, 12, 13)),
        ],
    ),
    seasons.weekly_cases_by_onset: (
        "date int int bigint bigint",
        [(date(2020, 12, 28), 2020, 53, 3, 3), (date(2021, 1, 11), 2021, 2, 7, 0)],
    ),
    seasons.reported_week_calendar: (
        "date bigint bigint bigint",
        [(date(2021, 1, 11), 7, 0, 7)],
    ),
    seasons.gap_filled_municipality_series: (
        "bigint date bigint",
        [
            (10, date(2020, 12, 28), 3),
            (10, date(2021, 1, 4), 0),
            (10, date(2021, 1, 11), 7),
        ],
    ),
    profiles.municipality_features: (
        "bigint string string bigint bigint bigint" + " double" * 5,
        [(10, "Alto", "AA", 10, 3, 2, 30.0, 33.33, 26.4, 30.0, 30.0)],
    ),
    exploration.epidemic_curve_by_state: (
        "date string int bigint double",
        [
            (date(2020, 1, 1), "AA", 1, 4, 4.0),
            (date(2020, 4, 1), "AA", 1, 1, 2.5),
            (date(2020, 1, 1), "99", 2, 0, 0.0),
            (date(2020, 4, 1), "99", 2, 1, 0.5),
        ],
    ),
    exploration.classification_by_state: (
        "int" + " bigint" * 6 + " int",
        [(1, 1, 2, 0, 1, 1, 5, 1), (99, 0, 0, 1, 0, 0, 1, 2)],
    ),
    exploration.missing_race_by_state: (
        "int bigint bigint double double double",
        [(1, 5, 1, 20.0, 60.0, 100 / 3), (99, 1, 1, 100.0, 60.0, 100 / 3)],
    ),
    exploration.age_boxplot_by_state: (
        "int int bigint bigint double double double int int bigint",
        [
            (1, 1, 5, 5, 20.0, 22.0, 24.0, 20, 24, 2),
            (99, 2, 1, 0, None, None, None, None, None, 0),
        ],
    ),
    exploration.pregnancy_status_counts: (
        "int string bigint bigint",
        [
            (1, "1º trim", 1, 2),
            (2, "2º trim", 0, 2),
            (3, "3º trim", 1, 2),
            (4, "Ignorada", 0, 2),
            (5, "Não", 0, 2),
            (6, "Não Informado", 1, 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    cases = [
        dict(
            zip(CASE_FIELDS, values), id_notificacao=case_id, id_paciente=100 + case_id
        )
        for case_id, values in enumerate(CASES, start=1)
    ]
    records = [
        dict(zip(RECORD_FIELDS, values), row_idx=idx)
        for idx, values in enumerate(RECORDS)
    ]
    orphan_notification = {"id_notificacao": 13, "id_paciente": 7, "nu_ano": 2021}
    tables = dict.fromkeys(schema.AUDITED_TABLES, cases) | {
        schema.NOTIFICATIONS: [*cases, orphan_notification],
        schema.RAW_EXPORT: records,
        schema.STATES: [{"id_uf": 1, "sg_uf": "AA"}, {"id_uf": 2, "sg_uf": "BB"}],
        schema.MUNICIPALITIES: [
            {"id_municipio": 10, "id_uf": 1, "nm_municipio": "Alto"},
            {"id_municipio": 20, "id_uf": 2, "nm_municipio": "Baixo"},
        ],
        schema.DISEASES: [],
        schema.COUNTRIES: [],
    }
    return write_folder(tmp_path_factory.mktemp("by_hand"), tables)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows_and_types(spark, folder, query):
    result_df, (expected_types, expected_rows) = query(spark, folder), EXPECTED[query]
    assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected_rows, key=repr
    )
