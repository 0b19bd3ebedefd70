"""Core model: the applicant dimension and the three facts.

The dimension and the application fact are both one projection of the staged
applications. The two child facts keep only rows whose applicant is modelled,
using an inner equi-join on ``application_id`` against the applicant keys
alone, so only one narrow column of the applications is shuffled. A single
applicant may own a large share of the payment rows; adaptive execution splits
that hot join partition at run time (see ``lendscope.session``), and broadcasts
the key side only when its measured size is under the broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.bands import age_band, delinquency_bucket, income_band
from lendscope.functions.casts import safe_ratio
from lendscope.functions.keys import surrogate_key
from lendscope.operators.staging import STG_APPLICATIONS_COLUMNS

DIM_APPLICANTS_COLUMNS = [
    "application_id", "gender", "education", "family_status", "housing_type", "income_type",
    "occupation", "owns_car", "owns_realty", "children_count", "age_years", "age_band",
    "employment_years", "income_band",
]

FCT_APPLICATIONS_COLUMNS = [
    "application_id", "is_default", "contract_type", "region_rating", "credit_amount",
    "income_total", "annuity_amount", "goods_price", "credit_to_income_ratio",
    "annuity_to_income_ratio", "ext_score_2", "ext_score_3",
]

FCT_BUREAU_CREDITS_COLUMNS = [
    "bureau_credit_id", "application_id", "credit_status", "credit_type",
    "days_since_credit_opened", "credit_sum", "credit_debt", "credit_overdue",
]

FCT_INSTALLMENTS_COLUMNS = [
    "installment_key", "application_id", "prev_loan_id", "installment_number", "amount_due",
    "amount_paid", "payment_shortfall", "days_late", "is_late", "delinquency_bucket",
]

# Fields whose combined text identifies a payment record, in key order.
INSTALLMENT_KEY_FIELDS = [
    "prev_loan_id", "installment_number", "installment_version", "days_due", "days_paid",
    "amount_paid",
]


def _dimension_columns():
    return {
        "age_band": age_band(F.col("age_years")),
        "income_band": income_band(F.col("income_total")),
    }


def _fact_columns():
    return {
        "credit_to_income_ratio": safe_ratio(F.col("credit_amount"), F.col("income_total"), 3),
        "annuity_to_income_ratio": safe_ratio(F.col("annuity_amount"), F.col("income_total"), 4),
    }


def dim_applicants(stg_apps: DataFrame) -> DataFrame:
    """Descriptive applicant attributes with age and income bands; no amounts, no outcome."""
    derived = _dimension_columns()
    return stg_apps.select(*[derived.get(c, F.col(c)).alias(c) for c in DIM_APPLICANTS_COLUMNS])


def fct_applications(stg_apps: DataFrame) -> DataFrame:
    """Outcome, loan amounts and the two affordability ratios per application."""
    derived = _fact_columns()
    return stg_apps.select(*[derived.get(c, F.col(c)).alias(c) for c in FCT_APPLICATIONS_COLUMNS])


def applicant_view(stg_apps: DataFrame) -> DataFrame:
    """The application fact and the dimension's attributes as one relation.

    Both are projections of the same staged row and ``application_id`` is
    unique there, so joining the fact to the dimension gives exactly these
    rows. Computing them in one pass avoids scanning the applications twice and
    shuffling both sides of a self-join.
    """
    derived = {**_dimension_columns(), **_fact_columns()}
    names = list(dict.fromkeys(FCT_APPLICATIONS_COLUMNS + DIM_APPLICANTS_COLUMNS))
    carried = [c for c in stg_apps.columns if c not in names and c not in STG_APPLICATIONS_COLUMNS]
    return stg_apps.select(*[derived.get(c, F.col(c)).alias(c) for c in names], *carried)


def with_applicant_attributes(fact: DataFrame, dim: DataFrame, columns: list[str]) -> DataFrame:
    """Add dimension attributes to an application-grain fact (inner join on the key)."""
    return fact.join(dim.select("application_id", *columns), "application_id", "inner")


def scope_to_applicants(child: DataFrame, applicant_keys: DataFrame) -> DataFrame:
    """Child rows whose ``application_id`` matches a modelled application.

    An inner join, so a key repeated among the applications would repeat the
    child row; rows with a null or unknown applicant are left out.
    """
    keys = applicant_keys.select("application_id")
    return child.join(keys, "application_id", "inner")


def fct_bureau_credits(stg_bureau: DataFrame, applicant_keys: DataFrame) -> DataFrame:
    """External credits of modelled applicants; ``days_overdue`` is dropped."""
    return scope_to_applicants(stg_bureau, applicant_keys).select(*FCT_BUREAU_CREDITS_COLUMNS)


def installment_facts(stg_inst: DataFrame) -> DataFrame:
    """Payment records with key, late flag and bucket, before scoping."""
    types = {f.name: f.dataType for f in stg_inst.schema.fields}
    key = surrogate_key([(F.col(c), types[c]) for c in INSTALLMENT_KEY_FIELDS])
    return stg_inst.select(
        key.alias("installment_key"),
        "application_id",
        "prev_loan_id",
        "installment_number",
        "amount_due",
        "amount_paid",
        "payment_shortfall",
        "days_late",
        (F.col("days_late") > 0).alias("is_late"),
        delinquency_bucket(F.col("days_late")).alias("delinquency_bucket"),
    )


def fct_installments(stg_inst: DataFrame, applicant_keys: DataFrame) -> DataFrame:
    """Payment records of modelled applicants; copies and unpaid records are kept."""
    return installment_facts(scope_to_applicants(stg_inst, applicant_keys)).select(
        *FCT_INSTALLMENTS_COLUMNS
    )
