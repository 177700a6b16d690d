"""Test table generators. All records, including the corrupted text, are synthetic."""

import csv
import io
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from epiledger import schema
from epiledger.schema import FORM, FORM_KEY, REQUIRED_FIELDS, Table

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

DIRTY_VALUES = (
    None,
    "",
    " ",
    "\t",
    "NA",
    " NA",
    "N/A",
    "nan",
    "#N/A N/A",
    "<NA>",
    "-1.#IND",
    "x",
    "inf",
    "1,0",
    "2.9",
    "1.5",
    "+1",
    "1e0",
    "-0.5",
    ".5",
    "3.",
    "1e999",
    "2147483648",
    "-2147483648",
    "\xa02\N{EM SPACE}",
    "1\n",
    "1\x00",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "\N{MOSQUITO}",
    "a|b",
    "∅",
    'a "quoted", long remark ' * 9,
    "2022-02-30",
    "2022-4-7",
    "1677-12-31",
    "31/12/2261",
    "20240229",
    "2024-0229",
    "2024-02-29 00:00",
)
AGE_CODES = (
    "4025",
    "4031",
    "4067",
    "4120",
    "4121",
    "3006",
    "2015",
    "25",
    "40250",
    "400025",
    "4025.0",
    "4-31",
    "4 31",
    "x025",
    "-4025",
    " 4031",
    "5025",
    "4031 anos completos",
)
MUNICIPALITY_IDS = (
    110001,
    110002,
    120001,
    130001,
    140001,
    150001,
    160001,
    170001,
    100001,
    999999,
)
UNKNOWN_MUNICIPALITY_IDS = (119999, 129999, 889999, 7)


def to_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    fields = {name: ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing fields with null."""
    return spark.createDataFrame(to_arrow_table(table, rows))


def write_folder(folder: Path, tables: dict[Table, list[dict]]) -> str:
    for table, rows in tables.items():
        pq.write_table(
            to_arrow_table(table, rows), folder / f"{table.title or table.name}.parquet"
        )
    return str(folder)


def _random_seasonal_date(rng: Random) -> date:
    while True:
        offset = rng.randrange(-20, 3300)
        if rng.random() < 0.55 + 0.45 * math.sin(2 * math.pi * offset / 365.25):
            return date(2018, 1, 1) + timedelta(offset)


def _inject_nulls(rng: Random, row: dict, null_rate: float = 0.06) -> dict:
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _generate_raw_record(rng: Random) -> dict:
    choice = rng.choice
    onset = choice([date(2020, 12, 31), date(2021, 1, 1), _random_seasonal_date(rng)])

    def format_date(day):
        return day.strftime(
            choice(["%Y-%m-%d"] * 6 + ["%Y%m%d", "%d/%m/%Y", " %Y-%m-%d\t"])
        )

    def random_municipality_id():
        return choice(["{}"] * 8 + ["{}.0", "+{}"]).format(
            choice(MUNICIPALITY_IDS * 2 + UNKNOWN_MUNICIPALITY_IDS)
        )

    record = {
        name: (
            format_date(onset + timedelta(rng.randint(-4, 110)))
            if dtype == "date"
            else choice("012")
        )
        for name, dtype in FORM.types.items()
    }
    record |= {
        "dt_sin_pri": format_date(onset),
        "dt_obito": choice(
            [None] * 3 + [format_date(onset + timedelta(rng.randint(-2, 3)))]
        ),
        "id_agravo": choice(["D1"] * 8 + ["d1", "D9"]),
        "nu_idade_n": choice(["4025", choice(AGE_CODES), f"4{rng.randrange(99):03d}"]),
        "cs_sexo": choice("FFFFMMIf"),
        "cs_gestant": choice("1234569"),
        "cs_raca": choice("123459"),
        "nu_ano": str(onset.year),
        "sg_uf_not": choice(["11", "11", "12", "13", "14", "15", "16", "17", "099"]),
        "id_municip": choice(["110001", random_municipality_id()]),
        "id_mn_resi": choice(["110001", random_municipality_id()]),
        "comuninf": choice([random_municipality_id(), "139999.0"]),
        "classi_fin": choice("0011122885"),
        "evolucao": choice(["0", "1", "1", "1.0", "2", "3", "9", "9"]),
    }
    return {
        name: choice(DIRTY_VALUES) if rng.random() < 0.05 else text
        for name, text in record.items()
    }


def _generate_raw_export(rng: Random) -> list[dict]:
    """Generate raw records, a third sharing one key, with sparse, signed, shuffled row indices."""
    records = [_generate_raw_record(rng) for _ in range(1500)]
    for record in records[::3]:
        record.update({name: rng.choice([None, "", "NA"]) for name in FORM_KEY})
    records += records[:100]
    row_indices = rng.sample(range(-(10**15), 10**15), len(records))
    return [
        record | {"row_idx": row_idx} for record, row_idx in zip(records, row_indices)
    ]


def format_csv_line(values, quoting=csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    single_line_values = [(value or "").replace("\n", " ") for value in values]
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(single_line_values)
    return buffer.getvalue()


def _generate_export_lines(rng: Random) -> list[dict]:
    headers = {
        "all.csv": FORM.columns,
        "Reordered.csv": ["remark", *sorted(FORM.columns), "cs_sexo"],
        "mínimo.csv": REQUIRED_FIELDS,
        "incomplete.csv": REQUIRED_FIELDS[1:],
    }
    malformed_lines = [
        "",
        "   ",
        "\t",
        "1,2",
        'a,"open',
        'a,"open""',
        'a"b,"c"d,""',
        "," * 60,
        '"a,b",""""',
    ]
    rows = [{"file_name": "headless.csv", "line_no": 2, "line_text": "1,2"}]
    for file_name, columns in headers.items():
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        lines = [format_csv_line([name.upper() for name in columns], quoting)]
        for record in (_generate_raw_record(rng) for _ in range(40)):
            lines.append(
                format_csv_line(
                    [record.pop(name, "other") for name in columns], quoting
                )
            )
        for line_no, text in enumerate(lines + malformed_lines, start=1):
            rows.append({"file_name": file_name, "line_no": line_no, "line_text": text})
    return rows


def _generate_case(rng: Random) -> dict:
    choice = rng.choice
    use_hot_key = rng.random() < 0.3
    onset = (
        date(2021, 1, 1)
        if use_hot_key
        else choice([date(1937, 3, 1), *[_random_seasonal_date(rng)] * 40])
    )
    small_municipality_id = 110100 + rng.randrange(30)
    case = {
        "id_agravo": "D1" if use_hot_key else choice(["D1", "D2", "d1", ""]),
        "dt_sin_pri": onset,
        "nu_idade_n": "4025" if use_hot_key else choice(AGE_CODES),
        "cs_sexo": "F" if use_hot_key else choice(["F", "F", "M", "M", "f", "", "Fem"]),
        "id_municipio_resi": choice(
            [
                110001,
                110001,
                small_municipality_id,
                choice(MUNICIPALITY_IDS + UNKNOWN_MUNICIPALITY_IDS),
            ]
        ),
        "id_municipio_not": (
            110001
            if use_hot_key
            else choice(MUNICIPALITY_IDS + UNKNOWN_MUNICIPALITY_IDS[:1])
        ),
        "id_municipio_inf": choice(MUNICIPALITY_IDS + UNKNOWN_MUNICIPALITY_IDS[:1]),
        "id_pais_resi": choice([1, 1, 77]),
        "idade_anos": choice([-3, 0, 4, 5, 9, 10, 59, 60, 250, rng.randrange(90)]),
        "cs_gestant": choice([1, 2, 3, 4, 5, 6, 9]),
        "cs_raca": choice([1, 4, 9]),
        "nu_ano": choice([onset.year] * 20 + [2081]),
        "sem_pri": choice(
            [0, 5, 52, 53, 54, 99, -12345, 1907, 202053, 202105, 2**31 - 1]
        ),
        "classi_fin": choice([0, 1, 1, 1, 2, 8, 8, 5]),
        "criterio": choice([0, 1, 1, 1, 2, 2, 2, 3]),
        "evolucao": choice([0, 1, 1, 9, 9, 9, 2, 3, 4]),
        "dt_obito": choice([None, None, onset + timedelta(rng.randint(-1, 2))]),
    }
    for name in ("dt_notificacao", "dt_investigacao", "dt_encerramento"):
        case[name] = onset + timedelta(rng.randint(-3, 105))
    return _inject_nulls(rng, case)


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order with 10% of them duplicated."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    """Generate all input tables with nulls, invalid values, orphan keys, duplicates and skew."""
    rng = Random(seed)
    base_time = datetime(2026, 1, 1, tzinfo=UTC)
    cases = [
        _generate_case(rng) | {"id_notificacao": i, "id_paciente": 9000 + i}
        for i in range(1, 2501)
    ]
    tables = {
        table: [case for case in cases if rng.random() > 0.03]
        for table in schema.AUDITED_TABLES
    }
    tables[schema.NOTIFICATIONS] = [
        case | {"id_paciente": rng.choice([None, 9001, *[case["id_paciente"]] * 12])}
        for case in tables[schema.NOTIFICATIONS]
    ]
    submissions = [
        _generate_case(rng) | {"submission_id": i * 3, "received_at": base_time}
        for i in range(400)
    ]
    for submission in submissions[::3]:
        submission.update(
            dt_sin_pri=date(2030, 1, 1), nu_idade_n="4025", id_municipio_not=None
        )
    changes = []
    for i in range(900):
        notification_id = 11 if i % 3 == 0 else rng.randrange(-5, 200)
        change_kind = rng.choice(
            ["clinical"] * 9 + ["places"] * 5 + ["Delete", "delete", "delete"]
        )
        change = {
            "id_notificacao": notification_id,
            "change_kind": (
                "places"
                if notification_id == 11 and change_kind == "delete" and i < 700
                else change_kind
            ),
            "usuario_db": "clerk",
        }
        change_metadata = {
            "change_id": i**3,
            "changed_at": base_time - timedelta(hours=i),
        }
        changes.append(
            _generate_case(rng) | _inject_nulls(rng, change, 0.02) | change_metadata
        )

    states = dict(zip(range(11, 19), ["AA", "BB", "CC", "DD", "EE", "FF", "BB", "ZZ"]))
    return tables | {
        schema.RAW_EXPORT: _generate_raw_export(rng),
        schema.EXPORT_LINES: _generate_export_lines(rng),
        schema.SUBMISSIONS: _shuffle_with_duplicates(rng, submissions),
        schema.CASE_CHANGES: _shuffle_with_duplicates(rng, changes),
        schema.STATES: [
            {"id_uf": code, "sg_uf": name} for code, name in states.items()
        ],
        schema.MUNICIPALITIES: [
            {
                "id_municipio": code,
                "id_uf": None if code == 999999 else code // 10000,
                "nm_municipio": rng.choice(["São Exemplo", "Vila d'Água", None]),
            }
            for code in (*MUNICIPALITY_IDS, *range(110100, 110130))
        ],
        schema.DISEASES: [{"id_cid": "D1", "nm_agravo": "Febre"}, {"id_cid": "D2"}],
        schema.COUNTRIES: [{"id_pais": 1, "nm_pais": "Pátria"}],
    }
