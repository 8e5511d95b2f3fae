"""Tab-separated field access.

Feed lines are split on tab with no quoting, keeping trailing empty fields.
Fields are addressed from zero; a missing field reads as null instead of
raising, which ANSI mode would otherwise do for an out-of-range index.

Helpers here build Spark SQL expression text: a whole rule is then parsed
once on the JVM rather than assembled from many small ``Column`` calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_sql(text: str = "text") -> str:
    """Split a decoded line on tab, keeping empty fields (limit -1)."""
    return rf"split({text}, '\t', -1)"


def field_sql(index: int | str, fields: str = "f") -> str:
    """Field ``index`` (a number or an int expression) of a split line; null when absent."""
    return f"get({fields}, {index})"


def arity_sql(fields: str = "f") -> str:
    """Number of fields of a split line."""
    return f"size({fields})"


def field(fields: str, index: int) -> Column:
    """Column of :func:`field_sql`."""
    return F.expr(field_sql(index, fields))


def arity(fields: str = "f") -> Column:
    """Column of :func:`arity_sql`."""
    return F.expr(arity_sql(fields))


def with_computed(df: DataFrame, **columns: str) -> DataFrame:
    """Add columns from SQL expressions, each evaluated exactly once per row.

    The columns are produced by a one-row ``inline`` generator. A filter on
    a generated column cannot be pushed below the generator, so the
    optimizer does not copy expensive expressions (decoding, splitting,
    parsing) into every predicate that uses them; they stay computed once
    and read as plain columns by everything downstream.
    """
    fields = ", ".join(f"'{name}', {expr}" for name, expr in columns.items())
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")
