"""Aggregate expressions shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.money import total


def orders_and_revenue() -> list[Column]:
    """Return the ``orders`` count and ``revenue`` sum for a group of fact rows."""
    return [F.count("*").alias("orders"), total("total_amount").alias("revenue")]


def sum_columns(*names: str) -> list[Column]:
    """Sum each of the given columns, keeping its original name."""
    return [F.sum(name).alias(name) for name in names]
