"""Label bands for ages, incomes, lateness and late-payment shares.

Every band is an ordered list of ``(upper_edge, label)`` pairs plus a label for
everything else. The edges and labels below are part of the published marts,
so they are stated once here and reused by the dimension, the facts, the marts
and the analyses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the applicant dimension: (exclusive upper edge in years, label).
AGE_BANDS = [(25, "Under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]
AGE_BAND_OTHER = "65+"

# Income bands of the applicant dimension: (exclusive upper edge, label).
INCOME_BANDS = [(100000, "Low (<100k)"), (200000, "Mid (100-200k)"), (350000, "High (200-350k)")]
INCOME_BAND_OTHER = "Very High (350k+)"

# Days-past-due buckets of a payment record: (inclusive upper edge in days late, label).
NO_PAYMENT_BUCKET = "No payment recorded"
DELINQUENCY_BUCKETS = [(0, "On time / Early"), (30, "1-30 DPD"), (60, "31-60 DPD"), (90, "61-90 DPD")]
DELINQUENCY_BUCKET_OTHER = "90+ DPD"

# Buckets from least to most severe, for "worst bucket" analyses.
DELINQUENCY_SEVERITY = [NO_PAYMENT_BUCKET] + [label for _, label in DELINQUENCY_BUCKETS] + [
    DELINQUENCY_BUCKET_OTHER
]

# Late-payment share bands: exactly 0, then (inclusive upper share, label).
NEVER_LATE_BAND = "No late payments"
LATE_SHARE_BANDS = [(0.10, "Up to 10% late"), (0.25, "10-25% late")]
LATE_SHARE_BAND_OTHER = "Over 25% late"

# Late-payment bands from best to worst, ranked 1 to 4.
LATE_BAND_ORDER = [NEVER_LATE_BAND] + [label for _, label in LATE_SHARE_BANDS] + [LATE_SHARE_BAND_OTHER]

# Education levels from lowest to highest, ranked 1 to 5.
EDUCATION_ORDER = [
    "Lower secondary",
    "Secondary",
    "Incomplete higher",
    "Higher education",
    "Academic degree",
]


def band(col: Column, edges: Sequence[tuple[float, str]], other: str, inclusive: bool = False) -> Column:
    """Label ``col`` by the first edge it falls under; null and the rest get ``other``."""
    expr = None
    for edge, label in edges:
        test = col <= F.lit(edge) if inclusive else col < F.lit(edge)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(other))


def age_band(years: Column) -> Column:
    """Age band; a missing age falls in ``65+``."""
    return band(years, AGE_BANDS, AGE_BAND_OTHER)


def income_band(income: Column) -> Column:
    """Income band; a missing income falls in the top band."""
    return band(income, INCOME_BANDS, INCOME_BAND_OTHER)


def delinquency_bucket(days_late: Column) -> Column:
    """Days-past-due bucket of one payment record; null lateness means unpaid."""
    return F.when(days_late.isNull(), F.lit(NO_PAYMENT_BUCKET)).otherwise(
        band(days_late, DELINQUENCY_BUCKETS, DELINQUENCY_BUCKET_OTHER, inclusive=True)
    )


def late_payment_band(rate: Column) -> Column:
    """Band of an applicant's (rounded, zero-filled) late-payment share."""
    return F.when(rate == F.lit(0), F.lit(NEVER_LATE_BAND)).otherwise(
        band(rate, LATE_SHARE_BANDS, LATE_SHARE_BAND_OTHER, inclusive=True)
    )


def rank_of(col: Column, order: Sequence[str]) -> Column:
    """1-based position of ``col`` in ``order``; null when absent."""
    expr = None
    for i, label in enumerate(order, start=1):
        test = col == F.lit(label)
        expr = F.when(test, F.lit(i)) if expr is None else expr.when(test, F.lit(i))
    return expr.cast("long")
