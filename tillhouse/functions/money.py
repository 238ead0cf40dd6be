"""Exact monetary aggregates and division that is safe for zero denominators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import REVENUE


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the amounts in a group, or 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(REVENUE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator.cast("double"), denominator)


def mean(amount: Column | str) -> Column:
    """Return the mean of a group as a double. ``avg`` would limit a decimal's mean to six decimal places."""
    return safe_divide(F.sum(amount), F.count(amount))


def sales_measures() -> list[Column]:
    """Return the two aggregates used by most sales reports: ``purchases`` and ``revenue``."""
    return [F.count("*").alias("purchases"), sum_money("price_in_usd").alias("revenue")]
