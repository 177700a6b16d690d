import csv
import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from epiledger import schema
from epiledger.plans import exports


def test_duplicates_report_round_trips_through_csv(awkward, tmp_path):
    removed_df = exports.report_removed_duplicates(
        awkward.raw_export, str(tmp_path / "report")
    )
    csv_rows = []
    for path in Path(tmp_path / "report").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == removed_df.columns and header[0] == "chave_grupo"
        csv_rows += map(tuple, rows)
    expected_df = removed_df.select(
        [col(name).cast("string") for name in removed_df.columns]
    ).fillna("")
    assert sorted(csv_rows) == sorted(expected_df.collect())
