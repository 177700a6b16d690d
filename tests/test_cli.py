"""End-to-end CLI tests, from CSV input to reports. The export data is synthetic."""

import pytest

from epiledger import cli, schema
from tests import one_by_one

EXPORT = """\
ID_AGRAVO,DT_SIN_PRI,DT_NOTIFIC,NU_ANO,NU_IDADE_N,CS_SEXO,CS_GESTANT,CS_RACA,SG_UF_NOT,SG_UF,\
ID_MUNICIP,ID_MN_RESI,CLASSI_FIN,EVOLUCAO,arquivo_origem
A928,2024-03-01,2024-03-04,2024,4025,F,2,4,29,29,292740,292740,1,1,a.csv
A928,2024-03-01,2024-03-05,2024,4025,F,NA,,29,29,292740,292740,1,1,a.csv
A928,02/03/2024,20240309,2024,3006,M,6,1,29,29,292740,292740,0,2,a.csv
A928,2024-03-03,2024-03-04,2024,4040,M,6,1,35,35,355030,355030,7,1,a.csv
A928,"2024-03-04
"""


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_check_fails_when_duplicates_remain(run, awkward_folder):
    assert "is_clean|false" in run("check", awkward_folder, status=1)


def test_missing_store_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        run("refresh-kpis", tmp_path)


def test_forecast_options_are_passed_to_job(spark, run, awkward_folder, tmp_path):
    run("forecast", awkward_folder, tmp_path, "--horizon", 4, "--flexibility", 0.5)
    assert spark.read.parquet(str(tmp_path / "future")).count() == 4


def test_load_steps_chain_through_parquet(run, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT)
    output = run("convert", tmp_path / "export.csv", tmp_path / "text")
    assert output.split() == ["records:4", "quarantine:1", "malformed:1"]
    input_args = (tmp_path / "text" / "destination=records", "--parquet")
    assert run("validate", *input_args, tmp_path / "valid").split() == [
        "accepted:3",
        "quarantine:1",
    ]
    assert run("deduplicate", *input_args, tmp_path / "kept").split() == [
        "read:4",
        "kept:3",
    ]


@pytest.mark.parametrize("command", ["validate", "deduplicate", "duplicates"])
def test_malformed_records_are_counted_and_written(spark, run, tmp_path, command):
    (tmp_path / "export.csv").write_text(EXPORT + "swallowed,by,the,open,quote\n")
    output_lines = run(command, tmp_path / "export.csv", tmp_path / "out").split()
    assert output_lines[-2:] == ["in_open_quote:1", "malformed:1"]
    malformed_df = spark.read.parquet(str(tmp_path / "out-unreadable"))
    assert sorted(row.line_no for row in malformed_df.collect()) == [6, 7]


def test_validate_rejects_csv_missing_required_column(run, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT.replace("CS_SEXO", "SEX"))
    with pytest.raises(SystemExit, match="required column"):
        run("validate", tmp_path / "export.csv", tmp_path / "out")


def test_load_fails_when_loaded_directory_has_new_files(run, tmp_path):
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(EXPORT)
    run("reset", store_dir, "--buckets", 2)
    assert run("load", input_dir, store_dir) == run("load", input_dir, store_dir)
    (input_dir / "b.csv").write_text(EXPORT)
    with pytest.raises(SystemExit, match="have changed"):
        run("load", input_dir, store_dir)


def test_study_years_and_week_type_are_configurable(
    spark, run, awkward_folder, tmp_path
):
    options = ("--years", 2020, 2021, "--weeks", "reported", "--first", 2, "--last", 1)
    run("analyse", awkward_folder, tmp_path, *options)
    series_ends_df = spark.read.parquet(str(tmp_path / "series_ends")).orderBy("ds")
    assert series_ends_df.select("series_end", "iso_year", "iso_week").collect() == [
        ("first", 2020, 5),
        ("first", 2020, 47),
        ("last", 2021, 52),
    ]


def test_validate_rejects_parquet_missing_required_columns(run, awkward, tmp_path):
    with pytest.raises(ValueError, match="row_idx"):
        run("validate", awkward.path(schema.PATIENTS), tmp_path / "out")


def test_diff_reports_changes_after_compaction(run, awkward, awkward_rows, tmp_path):
    store_dir = tmp_path / "store"
    run("copy", awkward.folder, store_dir)
    run("change", awkward.path(schema.CASE_CHANGES), store_dir)
    run("compact", store_dir, "--buckets", 2)
    output = run(
        "diff", store_dir, tmp_path / "diff", "--table", "tb_notificacao", "--since", 1
    )

    remaining = one_by_one.reference_apply_changes(awkward_rows)[0][
        schema.NOTIFICATIONS
    ]
    assert f"|D|{len(awkward_rows[schema.NOTIFICATIONS]) - len(remaining)}|" in output
    assert "|U|" not in output and "|I|" not in output
