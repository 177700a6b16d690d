"""Pack many short string columns into one to reduce sort and shuffle size.

Spark stores an eight-byte slot per string in a row and pads its data to a multiple of eight bytes,
so a record of mostly one-digit codes is about three times the size of its concatenated fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    is_valid_utf8,
    lit,
    split,
    substr,
    transform,
    unhex,
    when,
)

from epiledger.functions.evaluation import isolate_codegen

_SEPARATOR, _NULL = "\x1f", "\x1e"

# Prefix for hex-encoded rows, used when a value contains _SEPARATOR, _NULL or invalid UTF-8.
_HEX_MARKER = _NULL * 2


def pack(*cols: Column | str) -> Column:
    """Encode ``cols`` as one string that ``unpack`` decodes. Distinct inputs never collide."""
    values = array(*cols)
    joined = array_join(values, " ")
    is_plain = (
        is_valid_utf8(joined) & ~joined.contains(_SEPARATOR) & ~joined.contains(_NULL)
    )
    hex_encoded = concat(
        lit(_HEX_MARKER), array_join(array(*map(F.hex, cols)), _SEPARATOR, _NULL)
    )
    packed = when(is_plain, array_join(values, _SEPARATOR, _NULL)).otherwise(
        hex_encoded
    )
    return isolate_codegen(packed)


def unpack(column_name: str) -> Column:
    """Decode a packed column into an array of the original strings, preserving bytes and nulls."""
    packed = col(column_name)
    hex_parts = split(substr(packed, lit(len(_HEX_MARKER) + 1)), _SEPARATOR)
    return when(
        packed.startswith(_HEX_MARKER),
        transform(
            hex_parts, lambda part: when(part != _NULL, unhex(part).cast("string"))
        ),
    ).otherwise(
        transform(split(packed, _SEPARATOR), lambda part: when(part != _NULL, part))
    )
