"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    md5,
    sequence,
    transform,
    unhex,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return ``text``, or an empty string if null, with invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_key() -> Column:
    """Return the 16-byte MD5 digest of the text, used to process exact duplicates only once."""
    return unhex(md5(text_or_empty()))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols
    )


def fold(id_col: str, num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of the id as a string, modulo ``num_folds``."""
    return crc32(col(id_col).cast("string").cast("binary")) % num_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark may inline a named column into a lambda and recompute it for each element of an array.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indexes(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` isn't positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
