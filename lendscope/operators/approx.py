"""Approximate quantiles and distinct counts over large facts.

Each task summarises its own rows, and only sketches or counts are shuffled:

* days-late quantiles come from exact counts per day;
* leverage quantiles use Spark's ``percentile_approx`` with accuracy 10,000 (rank error
  at most 1/10,000 of the group size, returning actual values of the column);
* distinct applicants use the Apache DataSketches HLL sketch with
  ``lg_config_k`` 21. It keeps exact coupon lists for small groups (so counts
  below a few thousand come out exact) and has a relative standard error of
  about 0.07% for large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.bands import DELINQUENCY_SEVERITY, rank_of
from lendscope.functions.measures import row_count

QUANTILE_ACCURACY = 10000
HLL_LG_CONFIG_K = 21


def approx_credit_to_income_quantiles(applicants: DataFrame) -> DataFrame:
    """Quartiles and 90th percentile of credit-to-income per income band."""
    probs = [0.25, 0.5, 0.75, 0.9]
    rows = applicants.where(F.col("credit_to_income_ratio").isNotNull())
    q = F.percentile_approx(F.col("credit_to_income_ratio").cast("double"), probs, QUANTILE_ACCURACY)
    return (
        rows.groupBy("income_band")
        .agg(row_count().alias("n"), q.alias("q"))
        .select("income_band", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])])
        .orderBy(F.col("income_band").asc_nulls_last())
    )


def approx_days_late_quantiles(stg_inst: DataFrame, applications: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of days late among late payments, per contract type.

    Late records are first counted per (applicant, days late), at most a few
    hundred rows per applicant however many records it owns, and only those
    rows are joined to the applications for the contract type. Counts are then
    added up per contract type and day; a quantile is the first day at which the
    running total reaches its share of the records.
    """
    late = (
        stg_inst.where(F.col("days_late") > 0)
        .groupBy("application_id", "days_late")
        .agg(row_count().alias("_records"))
    )
    typed = late.join(applications.select("application_id", "contract_type"), "application_id", "inner")
    per_day = typed.groupBy("contract_type", "days_late").agg(F.sum("_records").alias("_records"))
    group = Window.partitionBy("contract_type")
    running = per_day.select(
        "contract_type",
        "days_late",
        F.sum("_records").over(group).alias("_all"),
        F.sum("_records").over(group.orderBy("days_late").rowsBetween(Window.unboundedPreceding, 0)).alias("_up_to"),
    )
    reached = {name: F.min(F.when(F.col("_up_to") >= F.col("_all") * share, F.col("days_late"))) for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))}
    return (
        running.groupBy("contract_type")
        .agg(F.max("_all").alias("late_records"), *[day.cast("long").alias(name) for name, day in reached.items()])
        .orderBy(F.col("contract_type").asc_nulls_last())
    )


def approx_distinct_applicants_by_bucket(fct_inst: DataFrame) -> DataFrame:
    """Exact records and approximate distinct applicants per days-past-due bucket."""
    sketch = F.hll_sketch_agg(F.col("application_id"), HLL_LG_CONFIG_K)
    return (
        fct_inst.groupBy("delinquency_bucket")
        .agg(row_count().alias("records"), F.hll_sketch_estimate(sketch).alias("approx_applicants"))
        .orderBy(rank_of(F.col("delinquency_bucket"), DELINQUENCY_SEVERITY))
    )
