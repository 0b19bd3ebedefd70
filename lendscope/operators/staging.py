"""Staging: rename and type the raw tables, one output row per raw row.

Nothing is dropped, merged or deduplicated here. Identifiers and the outcome
use strict casts, so a malformed id stops the build; amounts, scores and day
offsets use lenient casts, so one unreadable value becomes null instead.
Each function is a single projection that Spark fuses into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.casts import (
    NOT_EMPLOYED_SENTINEL,
    lenient_decimal,
    lenient_int,
    offset_to_years,
    parse_flag,
    recode,
    strict_int,
)

STG_APPLICATIONS_COLUMNS = [
    "application_id", "is_default", "contract_type", "gender", "owns_car", "owns_realty",
    "children_count", "income_total", "credit_amount", "annuity_amount", "goods_price",
    "income_type", "education", "family_status", "housing_type", "occupation", "age_years",
    "employment_years", "region_rating", "ext_score_2", "ext_score_3",
]

STG_BUREAU_COLUMNS = [
    "bureau_credit_id", "application_id", "credit_status", "credit_type",
    "days_since_credit_opened", "days_overdue", "credit_sum", "credit_debt", "credit_overdue",
]

STG_INSTALLMENTS_COLUMNS = [
    "prev_loan_id", "application_id", "installment_number", "installment_version", "days_due",
    "days_paid", "amount_due", "amount_paid", "days_late", "payment_shortfall",
]


def _typed(df: DataFrame):
    types = {f.name: f.dataType for f in df.schema.fields}

    def strict(name: str):
        return strict_int(F.col(name), types[name])

    def lenient(name: str):
        return lenient_int(F.col(name), types[name])

    def money(name: str):
        return lenient_decimal(F.col(name), types[name])

    return strict, lenient, money


def stg_applications(raw: DataFrame, carry: Sequence[Column] = (), labelled: bool = True) -> DataFrame:
    """Staged applications (one row per raw application).

    ``carry`` appends extra columns computed from the raw row in the same
    pass. Held-out applications have no outcome: with ``labelled=False``
    ``is_default`` is null.
    """
    strict, lenient, money = _typed(raw)
    days_employed = lenient("DAYS_EMPLOYED")
    outcome = strict("TARGET") if labelled else F.lit(None).cast("long")
    return raw.select(
        strict("SK_ID_CURR").alias("application_id"),
        outcome.alias("is_default"),
        F.col("NAME_CONTRACT_TYPE").alias("contract_type"),
        recode(F.col("CODE_GENDER"), "XNA", "Unknown").alias("gender"),
        parse_flag(F.col("FLAG_OWN_CAR")).alias("owns_car"),
        parse_flag(F.col("FLAG_OWN_REALTY")).alias("owns_realty"),
        strict("CNT_CHILDREN").alias("children_count"),
        money("AMT_INCOME_TOTAL").alias("income_total"),
        money("AMT_CREDIT").alias("credit_amount"),
        money("AMT_ANNUITY").alias("annuity_amount"),
        money("AMT_GOODS_PRICE").alias("goods_price"),
        F.col("NAME_INCOME_TYPE").alias("income_type"),
        F.col("NAME_EDUCATION_TYPE").alias("education"),
        F.col("NAME_FAMILY_STATUS").alias("family_status"),
        F.col("NAME_HOUSING_TYPE").alias("housing_type"),
        F.col("OCCUPATION_TYPE").alias("occupation"),
        offset_to_years(lenient("DAYS_BIRTH")).alias("age_years"),
        F.when(days_employed == F.lit(NOT_EMPLOYED_SENTINEL), F.lit(None).cast("long"))
        .otherwise(offset_to_years(days_employed))
        .alias("employment_years"),
        lenient("REGION_RATING_CLIENT").alias("region_rating"),
        money("EXT_SOURCE_2").alias("ext_score_2"),
        money("EXT_SOURCE_3").alias("ext_score_3"),
        *carry,
    )


def stg_bureau(raw: DataFrame) -> DataFrame:
    """Staged external credits; day offsets keep their sign, repeated rows stay."""
    strict, lenient, money = _typed(raw)
    return raw.select(
        strict("SK_ID_BUREAU").alias("bureau_credit_id"),
        strict("SK_ID_CURR").alias("application_id"),
        F.col("CREDIT_ACTIVE").alias("credit_status"),
        F.col("CREDIT_TYPE").alias("credit_type"),
        lenient("DAYS_CREDIT").alias("days_since_credit_opened"),
        lenient("CREDIT_DAY_OVERDUE").alias("days_overdue"),
        money("AMT_CREDIT_SUM").alias("credit_sum"),
        money("AMT_CREDIT_SUM_DEBT").alias("credit_debt"),
        money("AMT_CREDIT_SUM_OVERDUE").alias("credit_overdue"),
    )


def stg_installments(raw: DataFrame) -> DataFrame:
    """Staged payment records with days late and shortfall; copies and unpaid rows stay."""
    strict, lenient, money = _typed(raw)
    typed = raw.select(
        strict("SK_ID_PREV").alias("prev_loan_id"),
        strict("SK_ID_CURR").alias("application_id"),
        lenient("NUM_INSTALMENT_NUMBER").alias("installment_number"),
        lenient("NUM_INSTALMENT_VERSION").alias("installment_version"),
        lenient("DAYS_INSTALMENT").alias("days_due"),
        lenient("DAYS_ENTRY_PAYMENT").alias("days_paid"),
        money("AMT_INSTALMENT").alias("amount_due"),
        money("AMT_PAYMENT").alias("amount_paid"),
    )
    return typed.select(
        *typed.columns,
        (F.col("days_paid") - F.col("days_due")).alias("days_late"),
        (F.col("amount_due") - F.col("amount_paid")).try_cast("decimal(24,9)").alias("payment_shortfall"),
    )
