"""What lending rules would do to the portfolio: approval limits, fairness of reviews, risky segments, metric cube.

Applications are first counted per combination of the attributes in question. Everything after
that works on the counts, whose number depends on the attributes and not on the applications.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.bands import DELINQUENCY_BUCKETS, DELINQUENCY_BUCKET_OTHER, delinquency_bucket
from lendscope.functions.casts import MONEY_TOTAL, zero_fill
from lendscope.functions.measures import count_where, rate, row_count, total_or_zero

#: Demographic attributes watched for unequal treatment.
WATCHED_ATTRIBUTES = ["gender", "age_band", "education", "family_status", "income_band"]

#: Attributes of the metric cube, in the order in which ``grouped_by`` names them.
CUBE_ATTRIBUTES = ["contract_type", "income_band", "education", "age_band", "late_payment_band"]

#: Attributes that describe risk segments, in alphabetical order.
SEGMENT_ATTRIBUTES = [
    "age_band", "contract_type", "education", "family_status", "housing_type", "income_band", "income_type",
    "late_payment_band", "region_rating",
]

# Cube columns that count late payments, by days-past-due bucket.
LATE_BUCKET_COLUMNS = dict(
    zip(["dpd_1_30", "dpd_31_60", "dpd_61_90", "dpd_over_90"], [label for _, label in DELINQUENCY_BUCKETS[1:]] + [DELINQUENCY_BUCKET_OTHER])
)


def _share(part: Column, whole: Column) -> Column:
    """An unrounded fraction; null where there is nothing to take a share of."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def approval_cutoffs(profile: DataFrame) -> DataFrame:
    """What each limit on the share of late payments would approve, decline and avoid.

    ``profile`` has each application's ``late_payment_rate``, outcome and credit amount. The
    rates have 4 decimal places, so at most 10,001 limits are put in order.
    """
    per_rate = profile.groupBy(F.col("late_payment_rate").alias("cutoff")).agg(
        row_count().alias("applications"), F.sum("is_default").alias("defaults"), total_or_zero(F.col("credit_amount")).alias("exposure")
    )
    everything = Window.partitionBy(F.lit(0))
    up_to = everything.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = per_rate.select(
        "cutoff",
        F.sum("applications").over(up_to).alias("approved"),
        F.sum("applications").over(everything).alias("applications"),
        F.sum("exposure").over(up_to).cast(MONEY_TOTAL).alias("approved_exposure"),
        F.sum("defaults").over(up_to).alias("approved_defaults"),
        F.sum("defaults").over(everything).alias("defaults"),
    )
    declined, avoided = F.col("applications") - F.col("approved"), F.col("defaults") - F.col("approved_defaults")
    return sums.select(
        "cutoff",
        "approved",
        declined.alias("declined"),
        "approved_exposure",
        "approved_defaults",
        avoided.alias("declined_defaults"),
        _share(F.col("approved_defaults"), F.col("approved")).alias("approved_default_rate"),
        _share(avoided, declined).alias("declined_default_rate"),
        _share(avoided, F.col("defaults")).alias("defaults_avoided_share"),
    )


def fair_lending_monitor(applications: DataFrame, flagged: Column, attributes: Sequence[str] = WATCHED_ATTRIBUTES) -> DataFrame:
    """How often a review rule flags each demographic group, also among those who did not default.

    ``pass_ratio`` compares the share of a group that is not flagged with that of all others; below
    0.8 the rule weighs noticeably more on the group. A missing value is a group of its own.
    """
    groups = applications.withColumn("is_flagged", flagged).groupBy(*attributes).agg(
        row_count().alias("applicants"),
        count_where(F.col("is_flagged")).alias("flagged"),
        count_where(F.col("is_default") == 0).alias("non_defaulters"),
        count_where(F.col("is_flagged") & (F.col("is_default") == 0)).alias("false_flags"),
        count_where(F.col("is_flagged") & (F.col("is_default") == 1)).alias("flagged_defaults"),
    )
    counts = ["applicants", "flagged", "non_defaulters", "false_flags", "flagged_defaults"]
    pairs = F.array(*(F.struct(F.lit(name).alias("attribute"), F.col(name).cast("string").alias("value")) for name in attributes))
    values = groups.select(*counts, F.inline(pairs)).groupBy("attribute", "value").agg(*(F.sum(c).alias(c) for c in counts))
    all_values = Window.partitionBy("attribute")
    values = values.withColumns({
        "others": F.sum("applicants").over(all_values) - F.col("applicants"),
        "others_flagged": F.sum("flagged").over(all_values) - F.col("flagged"),
    })
    passed = _share(F.col("applicants") - F.col("flagged"), F.col("applicants"))
    return values.select(
        "attribute",
        "value",
        "applicants",
        "flagged",
        _share(F.col("flagged"), F.col("applicants")).alias("flagged_rate"),
        F.try_divide(passed, _share(F.col("others") - F.col("others_flagged"), F.col("others"))).alias("pass_ratio"),
        "non_defaulters",
        _share(F.col("false_flags"), F.col("non_defaulters")).alias("false_flag_rate"),
        _share(F.col("flagged_defaults"), F.col("flagged")).alias("flagged_default_rate"),
    )


def payment_bucket_counts(stg_inst: DataFrame) -> DataFrame:
    """Per applicant: payment records with a known lateness, and those in each late bucket."""
    bucket = delinquency_bucket(F.col("days_late"))
    late = [count_where(bucket == label).alias(name) for name, label in LATE_BUCKET_COLUMNS.items()]
    return stg_inst.groupBy("application_id").agg(F.count("days_late").alias("paid_records"), *late)


def metric_cube(applications: DataFrame, bucket_counts: DataFrame) -> DataFrame:
    """Risk metrics for every combination of the cube's attributes, subtotals and grand total included.

    ``grouped_by`` names the attributes that a row is grouped by, which tells a missing value
    from a subtotal. Without applications there is no row.
    """
    payments = ["paid_records", *LATE_BUCKET_COLUMNS]
    cells = applications.join(bucket_counts, "application_id", "left").groupBy(*CUBE_ATTRIBUTES).agg(
        row_count().alias("applications"),
        F.sum("is_default").alias("defaults"),
        F.sum("credit_amount").alias("exposure"),
        F.sum("credit_to_income_ratio").alias("ratios"),
        F.count("credit_to_income_ratio").alias("with_ratio"),
        *(F.sum(zero_fill(F.col(c))).alias(c) for c in payments),
    )
    names = F.concat_ws("+", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_ATTRIBUTES))
    totals = cells.cube(*CUBE_ATTRIBUTES).agg(
        names.alias("grouped_by"),
        *(F.sum(c).alias(c) for c in ("applications", "defaults", "exposure", "ratios", "with_ratio", *payments)),
    ).where("applications > 0")
    # These widths leave the quotient more decimal places than a rounding to 3 can notice.
    mean_ratio = F.try_divide(F.col("ratios").cast("decimal(28,9)"), F.col("with_ratio").cast("decimal(12,0)"))
    late = sum((F.col(c) for c in LATE_BUCKET_COLUMNS), F.lit(0))
    return totals.select(
        "grouped_by",
        *CUBE_ATTRIBUTES,
        "applications",
        "defaults",
        rate(F.col("defaults"), F.col("applications"), 4).alias("default_rate"),
        F.round("exposure", 0).cast(MONEY_TOTAL).alias("total_exposure"),
        F.round(mean_ratio, 3).cast(MONEY_TOTAL).alias("avg_credit_to_income"),
        *payments,
        rate(late, F.col("paid_records"), 4).alias("late_payment_rate"),
    )


def _subsets(parts: Column) -> Column:
    """All subsets of one, two or three elements of an array, each in the array's order."""
    after = lambda i: F.slice(parts, i + 2, F.greatest(F.size(parts) - i - 1, F.lit(0)))
    ones = F.transform(parts, lambda a: F.array(a))
    twos = F.flatten(F.transform(parts, lambda a, i: F.transform(after(i), lambda b: F.array(a, b))))
    threes = F.flatten(F.flatten(F.transform(parts, lambda a, i: F.transform(
        after(i), lambda b, j: F.transform(F.slice(parts, i + j + 3, F.greatest(F.size(parts) - i - j - 2, F.lit(0))), lambda c: F.array(a, b, c))
    ))))
    return F.concat(ones, twos, threes)


def risk_segment_search(applications: DataFrame, least_share: float = 0.01, least_lift: float = 1.5) -> DataFrame:
    """Borrower segments of up to three attributes that default far more than the portfolio.

    A segment must hold ``least_share`` of all applications, reach ``least_lift`` times their
    default rate, and default more than each broader segment around it. A missing value
    describes no segment.
    """
    cells = applications.groupBy(*SEGMENT_ATTRIBUTES).agg(row_count().alias("applications"), F.sum("is_default").alias("defaults"))
    everyone = cells.agg(F.sum("applications").alias("all_applications"), F.sum("defaults").alias("all_defaults"))
    named = F.array_compact(F.array(*(F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in SEGMENT_ATTRIBUTES)))
    found = cells.select("applications", "defaults", F.explode(_subsets(named)).alias("parts")).groupBy("parts").agg(
        F.sum("applications").alias("applications"), F.sum("defaults").alias("defaults")
    )
    # Each choice of attributes has at most 1 / least_share segments of this size, so few remain.
    exact = lambda factor: F.lit(str(factor)).cast("decimal(6,4)")
    large = found.join(F.broadcast(everyone), F.col("applications") >= F.col("all_applications") * exact(least_share))
    risky = large.where((F.col("defaults") > 0) & (F.col("defaults") * F.col("all_applications") >= F.col("all_defaults") * F.col("applications") * exact(least_lift)))
    broader = large.select(F.col("parts").alias("fewer"), F.col("applications").alias("around"), F.col("defaults").alias("defaults_around"))
    inside = risky.select("parts", "applications", "defaults", F.explode(_subsets(F.col("parts"))).alias("fewer")).where("size(fewer) < size(parts)")
    no_worse = inside.join(broader, "fewer").where("defaults * around <= defaults_around * applications").select("parts")
    default_rate = _share(F.col("defaults"), F.col("applications"))
    return risky.join(no_worse, "parts", "left_anti").select(
        F.array_join("parts", " & ").alias("segment"),
        "applications",
        "defaults",
        default_rate.alias("default_rate"),
        (default_rate / _share(F.col("all_defaults"), F.col("all_applications"))).alias("lift"),
    )
