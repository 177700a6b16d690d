"""Codegen and optimizer workarounds for large expressions. Neither helper changes any values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, greatest


def isolate_codegen(expr: Column) -> Column:
    """Evaluate the expression in its own generated method. Use in projections, not filters.

    Whole-stage codegen compiles a stage into one method, and the JVM does not JIT-compile methods
    over 8,000 bytes, which makes cleaning 37 fields four times slower. Repeating the expression
    triggers subexpression elimination, which moves it to a separate method called once per row.
    """
    return greatest(expr, expr)


def prevent_filter_pushdown(df: DataFrame, *column_names: str) -> DataFrame:
    """Block predicate pushdown on these columns so their expressions aren't inlined into filters."""
    for name in column_names:
        df = df.withColumn(name, explode(array(name)))
    return df
