"""Helpers that prevent Spark from re-evaluating an expensive expression at every reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` for use in a ``select`` so that it is evaluated once per row.

    Spark inlines a regular column's expression into every downstream filter, but does not inline generators.
    """
    return F.explode(F.array(expr))


def bind_once(expr: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(expr)`` as a single expression that evaluates ``expr`` only once."""
    return F.transform(F.array(expr), function)[0]
