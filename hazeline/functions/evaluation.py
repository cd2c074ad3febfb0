"""Helpers to avoid repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, even if downstream filters reference it.

    Catalyst's predicate pushdown inlines projected expressions into the filter. It cannot inline
    a generator, even one that yields a single row.
    """
    return F.explode(F.array(expr))
