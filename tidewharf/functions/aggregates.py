"""Aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_money(amount: Column | str) -> Column:
    """Cast an amount to two decimal places, replacing null with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast("decimal(22,2)")


def sum_money(amount: Column | str) -> Column:
    """Return the sum with two decimal places, or 0.00 for empty or all-null input."""
    return to_money(F.sum(amount))


def sum_counts(count: Column | str) -> Column:
    """Return the sum of counts, or 0 for empty or all-null input."""
    return F.coalesce(F.sum(count), F.lit(0))
