"""Credit history rolled up per applicant and per prior loan.

Children reach applicant grain *before* they meet the applications: joining
raw children would multiply rows, and rolling up first shrinks the shuffle to
one row per applicant. Every measure here is decomposable (counts, sums,
maxima, means), so Spark aggregates each task's rows first and a hot applicant
with a large share of all payment rows never reaches a single task whole.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.bands import late_payment_band
from lendscope.functions.casts import MONEY_TOTAL, zero_fill
from lendscope.functions.measures import (
    count_where,
    mean_where,
    money_total,
    positive_total,
    rate,
    row_count,
    total_or_zero,
)

BUREAU_ROLLUP_COLUMNS = [
    "application_id", "prior_credit_count", "active_credit_count", "bad_debt_count",
    "total_credit_sum", "total_credit_debt", "total_credit_overdue", "max_days_overdue",
]

INSTALLMENT_ROLLUP_COLUMNS = [
    "application_id", "installment_count", "late_payment_count", "late_payment_rate",
    "avg_days_late_when_late", "total_shortfall",
]

PROFILE_COLUMNS = [
    "application_id", "is_default", "prior_credit_count", "external_debt", "late_payment_rate",
]

# Credit statuses counted by the bureau rollup (exact text).
ACTIVE_STATUS = "Active"
BAD_DEBT_STATUS = "Bad debt"


def bureau_rollup(stg_bureau: DataFrame) -> DataFrame:
    """One row per applicant id in the bureau records (orphans and a null id included)."""
    return stg_bureau.groupBy("application_id").agg(
        row_count().alias("prior_credit_count"),
        count_where(F.col("credit_status") == ACTIVE_STATUS).alias("active_credit_count"),
        count_where(F.col("credit_status") == BAD_DEBT_STATUS).alias("bad_debt_count"),
        money_total(F.sum("credit_sum")).alias("total_credit_sum"),
        money_total(total_or_zero(F.col("credit_debt"))).alias("total_credit_debt"),
        money_total(total_or_zero(F.col("credit_overdue"))).alias("total_credit_overdue"),
        F.max("days_overdue").alias("max_days_overdue"),
    )


def paid_installments(stg_inst: DataFrame) -> DataFrame:
    """Payment records with a pay day; the amount paid may still be missing."""
    return stg_inst.where(F.col("days_paid").isNotNull())


def installment_sums(paid: DataFrame) -> DataFrame:
    """Additive per-applicant payment sums from which the rollup is finished.

    Kept separate so stored rollups can be merged incrementally: every column
    here adds up across batches of records.
    """
    late = F.col("days_late") > 0
    return paid.groupBy("application_id").agg(
        row_count().alias("installment_count"),
        count_where(late).alias("late_payment_count"),
        F.sum(F.when(late, F.col("days_late"))).alias("late_days_total"),
        money_total(positive_total(F.col("payment_shortfall"))).alias("total_shortfall"),
    )


def merged_sums(parts: DataFrame, largest: Collection[str] = ()) -> DataFrame:
    """Add up per-applicant sums of several sets of records; of the columns in ``largest``, take the largest value."""
    columns = [field for field in parts.schema if field.name != "application_id"]
    total = lambda field: (F.max if field.name in largest else F.sum)(field.name).cast(field.dataType).alias(field.name)
    return parts.groupBy("application_id").agg(*map(total, columns))


def finish_installment_rollup(sums: DataFrame) -> DataFrame:
    """Turn additive payment sums into the published rollup columns."""
    return sums.select(
        "application_id",
        "installment_count",
        "late_payment_count",
        rate(F.col("late_payment_count"), F.col("installment_count"), 4).alias("late_payment_rate"),
        F.round(
            F.try_divide(F.col("late_days_total").cast("double"), F.col("late_payment_count").cast("double")), 1
        ).alias("avg_days_late_when_late"),
        F.col("total_shortfall").cast(MONEY_TOTAL).alias("total_shortfall"),
    )


def installment_rollup(stg_inst: DataFrame) -> DataFrame:
    """One row per applicant id with at least one paid record (orphans included)."""
    late = F.col("days_late") > 0
    return (
        paid_installments(stg_inst)
        .groupBy("application_id")
        .agg(
            row_count().alias("installment_count"),
            count_where(late).alias("late_payment_count"),
            mean_where(F.col("days_late"), late, 1).alias("avg_days_late_when_late"),
            money_total(positive_total(F.col("payment_shortfall"))).alias("total_shortfall"),
        )
        .select(
            "application_id",
            "installment_count",
            "late_payment_count",
            rate(F.col("late_payment_count"), F.col("installment_count"), 4).alias("late_payment_rate"),
            "avg_days_late_when_late",
            "total_shortfall",
        )
    )


def applicant_credit_profile(
    applications: DataFrame,
    bureau_roll: DataFrame,
    installment_roll: DataFrame,
    keep: list[str] | None = None,
    history_flag: bool = False,
) -> DataFrame:
    """Each application's outcome with its zero-filled credit-history summary.

    ``keep`` names extra application columns to carry along (for slicing the
    profile by product or segment without another join); ``history_flag``
    adds ``has_paid_history``, true when the applicant has a payment rollup
    row, which zero-filling otherwise hides. The rollups are at
    applicant grain already, so both left joins are one-to-one and their
    shuffles reuse the rollups' own hash partitioning on ``application_id``.
    """
    extra = [c for c in (keep or []) if c not in PROFILE_COLUMNS]
    apps = applications.select("application_id", "is_default", *extra)
    b = bureau_roll.select("application_id", "prior_credit_count", "total_credit_debt")
    i = installment_roll.select(
        "application_id", "late_payment_rate", F.lit(True).alias("_has_paid_history")
    )
    joined = apps.join(b, "application_id", "left").join(i, "application_id", "left")
    return joined.select(
        "application_id",
        "is_default",
        zero_fill(F.col("prior_credit_count")).cast("long").alias("prior_credit_count"),
        zero_fill(F.col("total_credit_debt")).cast(MONEY_TOTAL).alias("external_debt"),
        zero_fill(F.col("late_payment_rate")).cast("double").alias("late_payment_rate"),
        *extra,
        *([F.coalesce(F.col("_has_paid_history"), F.lit(False)).alias("has_paid_history")] if history_flag else []),
    )


def banded_profile(profile: DataFrame) -> DataFrame:
    """The profile with its late-payment band."""
    return profile.withColumn("late_payment_band", late_payment_band(F.col("late_payment_rate")))


def prev_loan_rollup(stg_inst: DataFrame) -> DataFrame:
    """Repayment behaviour per (prior loan, applicant); copies count each time.

    Two aggregation levels instead of a distinct count: records first reach
    scheduled-installment grain, so counting installments is a row count at
    loan grain and every other measure is a sum of partial sums.
    """
    late = F.col("days_late") > 0
    per_installment = stg_inst.groupBy(
        "prev_loan_id", "application_id", "installment_number", "installment_version"
    ).agg(
        row_count().alias("records"),
        count_where(F.col("days_paid").isNotNull()).alias("paid_records"),
        count_where(late).alias("late_records"),
        F.sum("amount_due").alias("total_due"),
        F.sum("amount_paid").alias("total_paid"),
        positive_total(F.col("payment_shortfall")).alias("total_shortfall"),
        F.max("days_late").alias("max_days_late"),
    )
    return per_installment.groupBy("prev_loan_id", "application_id").agg(
        F.sum("records").alias("records"),
        row_count().alias("installments"),
        F.sum("paid_records").alias("paid_records"),
        F.sum("late_records").alias("late_records"),
        money_total(F.sum("total_due")).alias("total_due"),
        money_total(F.sum("total_paid")).alias("total_paid"),
        money_total(F.sum("total_shortfall")).alias("total_shortfall"),
        F.max("max_days_late").alias("max_days_late"),
    )


def split_payment_installments(stg_inst: DataFrame) -> DataFrame:
    """Scheduled installments paid in more than one record.

    An installment is (prior loan, number, version). Records first collapse
    to distinct whole records with their multiplicity, so exact copies are
    counted without collecting any group.
    """
    installment = ["prev_loan_id", "installment_number", "installment_version"]
    whole = stg_inst.groupBy(*stg_inst.columns).agg(row_count().alias("copies"))
    return (
        whole.groupBy(*installment)
        .agg(
            F.min("application_id").alias("application_id"),
            F.sum("copies").alias("records"),
            F.sum(F.when(F.col("days_paid").isNotNull(), F.col("copies")).otherwise(0)).alias("paid_records"),
            F.max("amount_due").alias("amount_due_max"),
            money_total(F.sum(F.col("amount_paid") * F.col("copies").cast("decimal(10,0)"))).alias("total_amount_paid"),
            row_count().alias("distinct_records"),
        )
        .where(F.col("records") > 1)
        .select(
            *installment,
            "application_id",
            "records",
            F.col("paid_records").cast("long").alias("paid_records"),
            "amount_due_max",
            "total_amount_paid",
            (F.col("records") - F.col("distinct_records")).alias("exact_copies"),
        )
    )


def repeated_payment_keys(stg_inst: DataFrame) -> DataFrame:
    """Groups of payment records equal in all six record-key fields (nulls equal)."""
    from lendscope.operators.core import INSTALLMENT_KEY_FIELDS

    return (
        stg_inst.groupBy(*INSTALLMENT_KEY_FIELDS)
        .agg(F.min("application_id").alias("application_id"), row_count().alias("records"))
        .where(F.col("records") > 1)
    )
