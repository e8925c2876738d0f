"""Columns evaluated once per row, whatever filters are placed above them.

Catalyst pushes a filter below the projection that defines the columns it
tests, copying their defining expressions into the filter. For a JSON parse
that means parsing every record twice (once to filter, once to project).
Columns produced by a generator are never copied that way, so expensive
parses are bound through a one-element `inline_outer`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add the given columns, each evaluated exactly once per row."""
    bound = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline_outer(F.array(bound)))
