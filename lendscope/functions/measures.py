"""Aggregate measures shared by the rollups and marts.

Each function returns an aggregate ``Column`` built from Spark's own
aggregates, so every one of them has a partial (map-side) phase: a single hot
applicant is pre-aggregated inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.casts import MONEY_TOTAL


def row_count() -> Column:
    return F.count(F.lit(1))


def count_where(pred: Column) -> Column:
    """Rows where ``pred`` is true; null does not count, and no rows gives 0."""
    return F.count(F.when(pred, F.lit(1)))


def total_or_zero(col: Column) -> Column:
    """Sum with null read as 0; negative values count."""
    return F.sum(F.coalesce(col, F.lit(0)))


def positive_total(col: Column) -> Column:
    """Sum of positive values only, so negatives never offset them."""
    return F.sum(F.when(col > 0, col).otherwise(F.lit(0)))


def money_total(col: Column) -> Column:
    """Decimal total widened to ``decimal(38, 9)``."""
    return col.cast(MONEY_TOTAL)


def mean(col: Column, places: int) -> Column:
    """Unweighted mean that skips nulls, rounded half away from zero."""
    return F.round(F.avg(col), places)


def mean_where(col: Column, pred: Column, places: int) -> Column:
    """Mean over rows where ``pred`` holds; null when none does."""
    return F.round(F.avg(F.when(pred, col)), places)


def rate(events: Column, rows: Column, places: int, percent: bool = False) -> Column:
    """``events / rows`` in floating point, optionally times 100, then rounded.

    Division comes before the multiplication, as the published marts do it
    (23 of 160 is 14.37, not 14.38). A zero ``rows`` gives null.
    """
    fraction = F.try_divide(events.cast("double"), rows.cast("double"))
    if percent:
        fraction = fraction * F.lit(100.0)
    return F.round(fraction, places)
