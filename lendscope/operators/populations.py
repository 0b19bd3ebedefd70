"""Held-out applications beside labelled ones: shared features, stability of the mix, and screening.

Both application tables are staged and banded by the same code, so a rate or a model learned on
one reads the other in the same terms. Payment history is rolled up per applicant before it
meets applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.bands import LATE_BAND_ORDER, late_payment_band
from lendscope.functions.casts import MONEY_TOTAL, zero_fill
from lendscope.functions.measures import count_where

#: Attributes whose mix is compared between two populations.
STABILITY_ATTRIBUTES = ["contract_type", "region_rating", "education", "income_band", "age_band", "late_payment_band"]

#: Smallest share that the stability index tells apart from none.
LEAST_SHARE = 0.0001

#: The band whose applicants are reviewed by hand: late on more than a quarter of their installments.
REVIEW_BAND = LATE_BAND_ORDER[-1]

FEATURE_COLUMNS = [
    "application_id", "is_labelled", "is_default", "credit_to_income_ratio", "annuity_to_income_ratio", "ext_score_2",
    "ext_score_3", "prior_credit_count", "active_credit_count", "external_debt", "has_paid_history", "late_payment_rate",
    "prior_loans", "max_days_late", "last_late_due",
]


def both_populations(labelled: DataFrame, held_out: DataFrame) -> DataFrame:
    """Applications with and without a known outcome, told apart by ``is_labelled``."""
    return labelled.withColumn("is_labelled", F.lit(True)).unionByName(held_out.withColumn("is_labelled", F.lit(False)))


def with_late_band(applications: DataFrame, installment_roll: DataFrame) -> DataFrame:
    """Add the late-payment band, and whether there is any paid record; without one, the rate reads as 0."""
    rates = installment_roll.select(F.col("application_id").alias("payer"), "late_payment_rate")
    joined = applications.join(rates, F.col("application_id") == F.col("payer"), "left")
    band = late_payment_band(zero_fill(F.col("late_payment_rate")).cast("double"))
    return joined.select(*applications.columns, band.alias("late_payment_band"), F.col("payer").isNotNull().alias("has_paid_history"))


def population_stability(applications: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Compare the mix of held-out with that of labelled applications, per attribute and value.

    ``applications`` holds both, told apart by ``is_labelled``. ``attribute_psi`` is the
    population stability index of the whole attribute: 0 for equal mixes, above 0.25 for
    populations so different that rates learned on one hardly hold for the other. Null is a
    value of its own. With an empty population, its shares are 0.
    """
    names = attributes or STABILITY_ATTRIBUTES
    pairs = F.array(*(F.struct(F.lit(name).alias("attribute"), F.col(name).cast("string").alias("value")) for name in names))
    counts = applications.select("is_labelled", F.inline(pairs)).groupBy("attribute", "value").agg(
        count_where(F.col("is_labelled")).alias("labelled"), count_where(~F.col("is_labelled")).alias("held_out")
    )
    # Each application has one value of each attribute, so the values add up to all of them.
    totals = counts.groupBy("attribute").agg(F.sum("labelled").alias("all_labelled"), F.sum("held_out").alias("all_held_out"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))
    shares = counts.join(totals, "attribute").withColumns(
        {"labelled_share": share("labelled", "all_labelled"), "held_out_share": share("held_out", "all_held_out")}
    )
    old, new = (F.greatest(F.col(c), F.lit(LEAST_SHARE)) for c in ("labelled_share", "held_out_share"))
    index = shares.groupBy("attribute").agg(F.sum((new - old) * F.log(new / old)).alias("attribute_psi"))
    return shares.join(index, "attribute").select("attribute", "value", "labelled", "held_out", "labelled_share", "held_out_share", "attribute_psi")


def payment_features(stg_inst: DataFrame) -> DataFrame:
    """Per applicant: number of prior loans, most days late, and when the latest installment paid late was due.

    Payments are first reduced to one row per loan, so an applicant with very many payments
    is never in one task whole.
    """
    late_due = F.max(F.when(F.col("days_late") > 0, F.col("days_due")))
    loans = stg_inst.groupBy("application_id", "prev_loan_id").agg(F.max("days_late").alias("max_days_late"), late_due.alias("last_late_due"))
    return loans.groupBy("application_id").agg(
        F.count("prev_loan_id").alias("prior_loans"), F.max("max_days_late").alias("max_days_late"), F.max("last_late_due").alias("last_late_due")
    )


def model_feature_table(applications: DataFrame, bureau_roll: DataFrame, installment_roll: DataFrame, stg_inst: DataFrame) -> DataFrame:
    """Affordability and history features of labelled and held-out applications, by one definition.

    ``applications`` holds both, told apart by ``is_labelled``. Missing history reads as 0,
    except where 0 would say something else: most days late and the latest late due day stay null.
    No demographic attribute is among the features.
    """
    credits = bureau_roll.select("application_id", "prior_credit_count", "active_credit_count", F.col("total_credit_debt").alias("external_debt"))
    paid = installment_roll.select("application_id", "late_payment_rate", F.lit(True).alias("has_paid_history"))
    joined = applications.join(credits, "application_id", "left").join(paid, "application_id", "left").join(payment_features(stg_inst), "application_id", "left")
    filled = {c: zero_fill(F.col(c)).cast("long") for c in ("prior_credit_count", "active_credit_count", "prior_loans")}
    filled["external_debt"] = zero_fill(F.col("external_debt")).cast(MONEY_TOTAL)
    filled["late_payment_rate"] = zero_fill(F.col("late_payment_rate")).cast("double")
    filled["has_paid_history"] = F.coalesce("has_paid_history", F.lit(False))
    return joined.withColumns(filled).select(*FEATURE_COLUMNS)


def screen_new_applications(labelled: DataFrame, held_out: DataFrame) -> DataFrame:
    """Screen held-out applications by how their late-payment band turned out among labelled ones.

    Both need :func:`with_late_band`. A band without labelled applicants has no known rate, and
    its expected amounts are null. Only payment behaviour bears on the result.
    """
    known = labelled.groupBy(F.col("late_payment_band").alias("band")).agg((F.sum("is_default") / F.count("*")).alias("expected_default_rate"))
    amount = F.col("credit_amount").cast("double") * F.col("expected_default_rate")
    return held_out.join(F.broadcast(known), F.col("late_payment_band") == F.col("band"), "left").select(
        "application_id",
        "late_payment_band",
        "has_paid_history",
        "credit_amount",
        "expected_default_rate",
        amount.alias("expected_default_amount"),
        (F.col("late_payment_band") == REVIEW_BAND).alias("manual_review"),
    )
