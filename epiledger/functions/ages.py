"""Age code decoding and age bands.

An age code is a unit digit (1 hours, 2 days, 3 months, 4 years) followed by a quantity.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, when

from epiledger.functions.cleaning import as_integer
from epiledger.functions.labels import lookup_label

MAX_PLAUSIBLE_AGE = 120

# Age pyramid labels by band index, and the lower bound of each band after the first.
AGE_BANDS = {
    1: "0-4 anos",
    2: "05-09 anos",
    3: "10-19 anos",
    4: "20-29 anos",
    5: "30-39 anos",
    6: "40-49 anos",
    7: "50-59 anos",
    8: "60+ anos",
    9: "Ignorado",
}
BAND_STARTS = (5, 10, 20, 30, 40, 50, 60)
UNKNOWN_BAND = 9


def _age_in_years(unit: Column, quantity: Column) -> Column:
    return when(unit == "4", quantity).when(unit.isin("1", "2", "3"), 0)


def decode_age_for_load(code: Column) -> Column:
    """Decode age in years for bulk loads: parse the code as a number; ages over 120 become null."""
    digits = as_integer(code).cast("string")
    quantity = digits.substr(2, 9).try_cast("int")
    years = _age_in_years(
        digits.substr(1, 1), when(quantity <= MAX_PLAUSIBLE_AGE, quantity)
    )
    return when((length(digits) >= 4) & ~digits.startswith("-"), years)


def decode_age_for_insert(code: Column) -> Column:
    """Decode age in years for single inserts: use the first four characters, with no age limit."""
    quantity = code.substr(2, 3)
    is_parseable = (length(code) >= 4) & quantity.rlike(r"^ *[+-]?\d+ *\z")
    return when(
        is_parseable, _age_in_years(code.substr(1, 1), quantity.try_cast("int"))
    )


def age_band(years: Column) -> Column:
    """Return the age band index, starting at 1 for the youngest; unknown ages sort last."""
    band_index = sum(((years >= start).cast("int") for start in BAND_STARTS), lit(1))
    return coalesce(band_index, lit(UNKNOWN_BAND))


def age_band_label(band_index: Column) -> Column:
    """Return the label for an age band index."""
    return lookup_label(band_index, AGE_BANDS, default=None)
