"""Presentation marts and the portfolio KPIs.

Each mart is one grouping over an application-grain relation, so the shuffle
carries at most one partially aggregated row per group per task; the outputs
have a handful of rows. Ratios are averaged after their row-level rounding and
percentages divide before they multiply, as the published figures do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.casts import MONEY_TOTAL
from lendscope.functions.measures import mean, rate, row_count
from lendscope.operators.history import banded_profile

DEFAULT_BY_SEGMENT_COLUMNS = ["income_band", "education", "applications", "defaults", "default_rate_pct"]
PORTFOLIO_EXPOSURE_COLUMNS = [
    "contract_type", "income_band", "loans", "total_exposure", "avg_loan_size",
    "avg_credit_to_income", "default_rate_pct",
]
CREDIT_HISTORY_RISK_COLUMNS = [
    "late_payment_band", "applicants", "avg_prior_credits", "avg_external_debt", "defaults",
    "default_rate_pct",
]
PORTFOLIO_KPIS_COLUMNS = [
    "total_applications", "total_defaults", "default_rate", "total_exposure", "avg_credit_to_income",
]


def order_report(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Sort a report by its measure, largest first; ties by the group keys ascending, nulls last."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])


def default_rate_report(df: DataFrame, by: Sequence[str], count_name: str = "applications") -> DataFrame:
    """Rows, defaults and default % per group of an application-grain relation."""
    return df.groupBy(*by).agg(
        row_count().alias(count_name),
        F.sum("is_default").alias("defaults"),
    ).withColumn("default_rate_pct", rate(F.col("defaults"), F.col(count_name), 2, percent=True))


def default_by_segment(applications: DataFrame, by: Sequence[str] = ("income_band", "education")) -> DataFrame:
    """Applications, defaults and default % per borrower segment, riskiest first."""
    report = default_rate_report(applications, by)
    return order_report(report, "default_rate_pct", by).select(*by, "applications", "defaults", "default_rate_pct")


def portfolio_exposure(
    applications: DataFrame, by: Sequence[str] = ("contract_type", "income_band")
) -> DataFrame:
    """Loans, exposure, mean loan size, mean leverage and default % per cell, largest exposure first."""
    report = applications.groupBy(*by).agg(
        row_count().alias("loans"),
        F.round(F.sum("credit_amount"), 0).cast(MONEY_TOTAL).alias("total_exposure"),
        mean(F.col("credit_amount"), 0).cast(MONEY_TOTAL).alias("avg_loan_size"),
        mean(F.col("credit_to_income_ratio"), 2).cast(MONEY_TOTAL).alias("avg_credit_to_income"),
        F.sum("is_default").alias("_defaults"),
    )
    report = report.withColumn("default_rate_pct", rate(F.col("_defaults"), F.col("loans"), 2, percent=True))
    return order_report(report, "total_exposure", by).select(*by, *PORTFOLIO_EXPOSURE_COLUMNS[2:])


def credit_history_risk(profile: DataFrame) -> DataFrame:
    """Flagship: default rate, applicants and balance-sheet means per late-payment band."""
    report = banded_profile(profile).groupBy("late_payment_band").agg(
        row_count().alias("applicants"),
        mean(F.col("prior_credit_count"), 1).cast("double").alias("avg_prior_credits"),
        mean(F.col("external_debt"), 0).cast(MONEY_TOTAL).alias("avg_external_debt"),
        F.sum("is_default").alias("defaults"),
    )
    report = report.withColumn("default_rate_pct", rate(F.col("defaults"), F.col("applicants"), 2, percent=True))
    return order_report(report, "default_rate_pct", ["late_payment_band"]).select(*CREDIT_HISTORY_RISK_COLUMNS)


def portfolio_kpis(applications: DataFrame) -> DataFrame:
    """One row of headline figures; with no applications the count is 0 and the rest null."""
    totals = applications.agg(
        row_count().alias("total_applications"),
        F.sum("is_default").alias("total_defaults"),
        F.round(F.sum("credit_amount"), 0).cast(MONEY_TOTAL).alias("total_exposure"),
        mean(F.col("credit_to_income_ratio"), 3).cast(MONEY_TOTAL).alias("avg_credit_to_income"),
    )
    return totals.select(
        "total_applications",
        "total_defaults",
        rate(F.col("total_defaults"), F.col("total_applications"), 4).alias("default_rate"),
        "total_exposure",
        "avg_credit_to_income",
    )
