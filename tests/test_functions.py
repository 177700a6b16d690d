"""Tests for column expressions on synthetic and deliberately corrupted values."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, lit, nullif, struct

from epiledger.functions import ages, cleaning, rates, weeks
from epiledger.functions.evaluation import isolate_codegen, prevent_filter_pushdown
from epiledger.schema import Table
from tests.made_up import DIRTY_VALUES, make_df


def evaluate(spark, function, inputs, *types):
    """Map each input to the function's result. Inputs are tuples if several types are given."""
    table = Table("inputs", ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(types)))
    rows = [
        dict(zip(table.columns, value if types[1:] else [value])) for value in inputs
    ]
    results = (
        make_df(spark, table, rows).select(function(*map(col, table.columns))).collect()
    )
    return {value: result for value, (result,) in zip(inputs, results)}


def reference_clean_text(raw):
    return None if raw in (None, *cleaning.MISSING_TOKENS) else raw.strip() or None


def reference_parse_integer(raw):
    text = reference_clean_text(raw) or ""
    try:
        number = int(float(text)) if re.fullmatch("[0-9+.eE-]+", text) else None
    except (ValueError, OverflowError):
        return None
    return number if number is not None and -(2**31) <= number < 2**31 else None


def reference_parse_date(raw):
    text = reference_clean_text(raw) or ""
    for date_format in ("%Y-%m-%d", "%Y%m%d", "%d/%m/%Y"):
        try:
            parsed = datetime.strptime(text, date_format).date()
        except ValueError:
            continue
        if parsed.strftime(date_format) == text and 1678 <= parsed.year <= 2261:
            return parsed
    return None


@pytest.fixture(scope="module")
def texts():
    """Return dirty values, plus valid ones fuzzed by inserting, replacing or deleting characters."""
    rng = Random(1)
    valid_values = [
        "2024-02-29",
        "16780101",
        "31/12/2261",
        "1.5e3",
        "2147483647",
        "-2147483648.9",
        "NA",
    ]
    padded = (f"{space}7{space}" for space in cleaning.WHITE_SPACE)
    samples = {*DIRTY_VALUES, *cleaning.MISSING_TOKENS, *padded}
    for _ in range(6000):
        text = rng.choice(valid_values)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            inserted = rng.choice([*"0123456789-+/.eEdT \t\n\xa0\x00", ""])
            text = text[:pos] + inserted + text[pos + rng.randrange(2) :]
        samples.add(text)
    return list(samples)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "reader, plain",
    [
        (cleaning.as_text, reference_clean_text),
        (cleaning.as_integer, reference_parse_integer),
        (cleaning.as_date, reference_parse_date),
    ],
)
def test_parsers_match_python_reference(spark, settings, texts, reader, plain, ansi):
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, reader, texts, "string") == {
            text: plain(text) for text in texts
        }


def test_age_decoding_for_load_and_insert(spark):
    expected = {
        "4025": (25, 25),
        "3006": (0, 0),
        "1000": (0, 0),
        "4120": (120, 120),
        "4121": (None, 121),
        "4200": (None, 200),
        "40250": (None, 25),
        "400025": (25, 0),
        "4025.0": (25, 25),
        " 4031": (31, None),
        "4 31": (None, 31),
        "4-31": (None, -31),
        "0425": (None, None),
        "3x06": (None, None),
        "-4025": (None, None),
        "5025": (None, None),
        "425": (None, None),
        "25": (None, None),
        " ": (None, None),
        None: (None, None),
    }

    def decode_ages(code):
        return struct(ages.decode_age_for_load(code), ages.decode_age_for_insert(code))

    assert evaluate(spark, decode_ages, list(expected), "string") == expected


def test_age_band_boundaries(spark):
    expected = {
        -1: 1,
        4: 1,
        5: 2,
        9: 2,
        10: 3,
        19: 3,
        20: 4,
        59: 7,
        60: 8,
        300: 8,
        None: 9,
    }
    assert evaluate(spark, ages.age_band, list(expected), "int") == expected


def test_iso_monday_matches_python_reference(spark):
    def reference_iso_monday(year, week):
        try:
            return date.fromisocalendar(year, week, 1)
        except (TypeError, ValueError):
            return None

    years = [None, 0, 2**31 - 1, *range(2014, 2033)]
    week_numbers = [None, -1, 202101, *range(55)]
    pairs = list(product(years, week_numbers))
    actual = evaluate(spark, weeks.iso_monday, pairs, "int", "int")
    assert actual == {pair: reference_iso_monday(*pair) for pair in pairs}


def test_week_labels(spark):
    expected = {
        202601: "2026 - Sem 01",
        5: "5",
        1907: "1907",
        2026011: "2026011",
        None: None,
    }
    assert evaluate(spark, weeks.week_label, list(expected), "int") == expected


def test_percentages_round_half_up_from_exact_value(spark):
    def reference_percentage(part, total):
        if total:
            return float(
                (Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
        return None

    pairs = [
        *product(range(-3, 40), [0, 3, 32, 160, 800]),
        (201, 20_000),
        (10**15, 3 * 10**15),
    ]
    actual = evaluate(spark, rates.rounded_percentage, pairs, "bigint", "bigint")
    assert actual == {pair: reference_percentage(*pair) for pair in pairs}


def test_evaluation_helpers_preserve_values_and_nulls(spark):
    df = spark.range(4).withColumn(
        "odd", isolate_codegen(nullif(col("id") % 2, lit(0)))
    )
    assert prevent_filter_pushdown(df, "odd").collect() == [
        (0, None),
        (1, 1),
        (2, None),
        (3, 1),
    ]
