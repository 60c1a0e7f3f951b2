"""Helpers for building projections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the named fields."""
    return F.struct(*alias_columns(fields))


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one output row per mapping."""
    return F.inline(F.array(*(make_struct(**row) for row in rows)))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Project expensive expressions so that downstream filters reuse their results.

    Catalyst pushes a filter through a plain projection by inlining the expression into every
    predicate, which would parse the same string several times per row. A generator blocks this pushdown.
    """
    return explode_rows([columns])
