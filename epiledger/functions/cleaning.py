"""Lenient parsers for raw export strings. Unparseable values become null instead of raising.

Most values are already clean, so each parser tries a cheap regex first and only trims or
reformats the rest. Casts are guarded by regexes because a failed cast costs a JVM exception.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, when

# Null placeholders written by spreadsheet and DataFrame tools. Matched without trimming.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Every character with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_YEAR_1678_TO_2261 = r"(?:2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01])"


def is_present(raw: Column) -> Column:
    """Return true unless null or a missing token. Whitespace and invalid values count as present."""
    return raw.isNotNull() & ~raw.isin(*MISSING_TOKENS)


def null_if_missing(raw: Column) -> Column:
    """Replace missing tokens with null, leaving other values unchanged."""
    return when(~raw.isin(*MISSING_TOKENS), raw)


def strip(raw: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(raw, lit(WHITE_SPACE))


def as_text(raw: Column) -> Column:
    """Return the trimmed string, or null if it is missing or blank."""
    stripped = when(raw.rlike(r"^[!-~]++\z"), raw).when(strip(raw) != "", strip(raw))
    return when(is_present(raw), stripped)


def as_number(raw: Column) -> Column:
    """Parse an ASCII number with optional sign, decimal point and exponent as a double."""
    text = strip(raw)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def as_integer(raw: Column) -> Column:
    """Parse a number and truncate toward zero ('2.9' becomes 2); null on 32-bit overflow."""
    return when(raw.rlike(r"^\d{1,9}\z"), raw.try_cast("int")).otherwise(
        as_number(raw).try_cast("int")
    )


def as_date(raw: Column) -> Column:
    """Parse a valid yyyy-MM-dd, yyyyMMdd or dd/MM/yyyy date in the years 1678 to 2261."""
    year, text = _YEAR_1678_TO_2261, strip(raw)
    iso_date = (
        when(raw.rlike(rf"^{year}-\d\d-\d\d\z"), raw)
        .when(
            text.rlike(rf"^{year}(-?)\d\d\1\d\d\z"),
            regexp_replace(text, r"^(\d{4})(\d\d)", "$1-$2-"),
        )
        .when(
            text.rlike(rf"^\d\d/\d\d/{year}\z"),
            regexp_replace(text, "(..)/(..)/(....)", "$3-$2-$1"),
        )
    )
    return iso_date.try_cast("date")
