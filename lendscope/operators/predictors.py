"""How well single measures separate defaulters from others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.bands import EDUCATION_ORDER
from lendscope.functions.casts import MONEY_TOTAL
from lendscope.functions.measures import count_where, row_count
from lendscope.operators.insights import debt_to_income

#: Measures that are compared, in the order of a report: behaviour, debt, affordability, scores, demographics.
PREDICTORS = [
    "late_payment_rate", "prior_credit_count", "external_debt", "debt_to_income", "credit_to_income_ratio",
    "annuity_to_income_ratio", "income_total", "ext_score_2", "ext_score_3", "age_years", "education_rank",
]

#: Application columns that :func:`with_predictors` needs beside the credit profile.
APPLICATION_COLUMNS = [
    "credit_to_income_ratio", "annuity_to_income_ratio", "income_total", "ext_score_2", "ext_score_3", "age_years", "education",
]


def with_predictors(profile: DataFrame) -> DataFrame:
    """The credit profile with debt relative to income and the rank of the education level."""
    rank = F.nullif(F.array_position(F.array(*map(F.lit, EDUCATION_ORDER)), F.col("education")), F.lit(0))
    return profile.withColumns({"debt_to_income": debt_to_income(F.col("external_debt"), F.col("income_total")), "education_rank": rank})


def predictor_strength(rows: DataFrame, written: Callable[[DataFrame], DataFrame], predictors: list[str] | None = None) -> DataFrame:
    """For each predictor, the chance that a defaulter has a larger value than another applicant (``auc``).

    It is exact, with equal values counting half, and no pairs are formed. Applications are
    counted per distinct value and sorted into ranges. What lies below a value is then a total over
    earlier ranges plus a running sum inside its own, so no task needs all values of a predictor.

    ``written`` stores a relation and reads it back, which fixes the ranges.
    """
    names = predictors or PREDICTORS
    pairs = F.array(*(F.struct(F.lit(name).alias("predictor"), F.col(name).cast(MONEY_TOTAL).alias("value")) for name in names))
    values = rows.select("is_default", F.inline(pairs)).where("value is not null")
    counts = values.groupBy("predictor", "value").agg(
        row_count().alias("rows"), count_where(F.col("is_default") == 1).alias("defaults"), count_where(F.col("is_default") == 0).alias("others")
    )
    counts = written(counts.repartitionByRange("predictor", "value").withColumn("range", F.spark_partition_id()))

    earlier = Window.partitionBy("predictor").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("predictor", "range").agg(F.sum("others").alias("inside"))
    ranges = ranges.select("predictor", "range", F.coalesce(F.sum("inside").over(earlier), F.lit(0)).alias("before"))
    lower = Window.partitionBy("predictor", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("before") + F.coalesce(F.sum("others").over(lower), F.lit(0))
    # Counted in halves of a pair, so that ties stay whole numbers.
    won = F.col("defaults").cast("decimal(18,0)") * (2 * below + F.col("others")).cast("decimal(19,0)")
    report = counts.join(ranges, ["predictor", "range"]).withColumn("won", won).groupBy("predictor").agg(
        F.sum("rows").alias("applications"), F.sum("defaults").alias("defaults"), F.sum("others").alias("others"), F.sum("won").alias("won")
    )
    auc = F.try_divide(F.col("won").cast("double"), 2 * F.col("defaults").cast("double") * F.col("others").cast("double"))
    known = rows.sparkSession.createDataFrame([(name,) for name in names], "predictor string")
    return known.join(report.withColumn("auc", auc), "predictor", "left").select(
        "predictor",
        F.coalesce("applications", F.lit(0)).alias("applications"),
        F.coalesce("defaults", F.lit(0)).alias("defaults"),
        "auc",
        F.abs(2 * F.col("auc") - 1).alias("strength"),
    )
