"""Analyses that answer the portfolio's risk questions from the marts and facts.

Most analyses start from a mart (a handful of rows) and use windows over that
small result; the ones that start from payment records first reduce them to
applicant grain (at most one row per applicant and bucket) so no join ever
sees a hot applicant's raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.bands import (
    DELINQUENCY_SEVERITY,
    EDUCATION_ORDER,
    LATE_BAND_ORDER,
    NEVER_LATE_BAND,
    delinquency_bucket,
    rank_of,
)
from lendscope.functions.casts import MONEY, MONEY_TOTAL, NOT_EMPLOYED_SENTINEL, safe_ratio, zero_fill
from lendscope.functions.measures import count_where, mean, rate, row_count, total_or_zero
from lendscope.operators.history import banded_profile
from lendscope.operators.marts import default_rate_report, order_report

# Contract types shown as columns of the product risk matrix (exact text).
CASH_LOANS = "Cash loans"
REVOLVING_LOANS = "Revolving loans"


def _whole(df: DataFrame) -> Window:
    """A window over all rows of a small, already aggregated result."""
    return Window.partitionBy(F.lit(0))


def risk_lift(profile: DataFrame) -> DataFrame:
    """Each late-payment band's default rate as a multiple of the never-late band and the portfolio."""
    bands = banded_profile(profile).groupBy("late_payment_band").agg(
        row_count().alias("applicants"), F.sum("is_default").alias("defaults")
    )
    rate_ = F.try_divide(F.col("defaults").cast("double"), F.col("applicants").cast("double"))
    bands = bands.withColumn("default_rate", rate_)
    w = _whole(bands)
    baseline = F.max(F.when(F.col("late_payment_band") == NEVER_LATE_BAND, F.col("default_rate"))).over(w)
    portfolio = F.try_divide(F.sum("defaults").over(w).cast("double"), F.sum("applicants").over(w).cast("double"))
    return bands.select(
        "late_payment_band",
        "applicants",
        "defaults",
        "default_rate",
        F.when(baseline != 0, F.col("default_rate") / baseline).alias("lift_vs_baseline"),
        F.when(portfolio != 0, F.col("default_rate") / portfolio).alias("lift_vs_portfolio"),
    )


def risk_gradient(
    report: DataFrame, band: str, order: Sequence[str], measure: str, within: Sequence[str] = (), rank_name: str = "band_rank"
) -> DataFrame:
    """Change in ``measure`` from each ranked band to the nearest lower-ranked band present.

    ``within`` holds other attributes constant: the change is taken inside
    each of their groups. Bands outside ``order`` are left out.
    """
    ranked = report.withColumn(rank_name, rank_of(F.col(band), order)).where(F.col(rank_name).isNotNull())
    w = Window.partitionBy(*within).orderBy(rank_name) if within else Window.partitionBy(F.lit(0)).orderBy(rank_name)
    return ranked.withColumn("change_pct", F.col(measure) - F.lag(measure).over(w))


def risk_gradient_late_bands(credit_history: DataFrame) -> DataFrame:
    """Change in default % from each late-payment band to the next worse, flagging any fall."""
    g = risk_gradient(credit_history, "late_payment_band", LATE_BAND_ORDER, "default_rate_pct")
    return g.select(
        "late_payment_band",
        "band_rank",
        "default_rate_pct",
        "change_pct",
        (F.col("change_pct") < 0).alias("is_reversal"),
    ).orderBy("band_rank")


def education_gradient_within_income(segments: DataFrame) -> DataFrame:
    """Within each income band, change in default % as education rises; flags rises."""
    g = risk_gradient(
        segments, "education", EDUCATION_ORDER, "default_rate_pct", within=["income_band"], rank_name="education_rank"
    )
    return g.select(
        "income_band",
        "education",
        "education_rank",
        "applications",
        "default_rate_pct",
        "change_pct",
        (F.col("change_pct") > 0).alias("is_reversal"),
    ).orderBy("income_band", "education_rank")


def measure_spread(report: DataFrame, band: str, measures: Sequence[str]) -> DataFrame:
    """Lowest and highest band value of each measure, the bands holding them, and their ratio."""
    long = report.select(
        band,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        ).alias("m"),
    ).select(band, "m.measure", "m.value")
    # Both extremes break ties by the alphabetically first band.
    lowest = F.min(F.struct("value", band))
    highest = F.min(F.struct((-F.col("value")).alias("negated"), F.col(band)))
    spread = long.where(F.col("value").isNotNull()).groupBy("measure").agg(lowest.alias("lo"), highest.alias("hi")).select(
        "measure",
        F.col("lo.value").alias("min_value"),
        F.col("lo")[band].alias("min_band"),
        (-F.col("hi.negated")).alias("max_value"),
        F.col("hi")[band].alias("max_band"),
    )
    order = F.array_position(F.array(*[F.lit(m) for m in measures]), F.col("measure"))
    return spread.withColumn(
        "spread_ratio", F.when(F.col("min_value") > 0, F.col("max_value") / F.col("min_value"))
    ).orderBy(order)


def extremes(report: DataFrame, measure: str, tie_breaks: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """The rows with the largest and the smallest ``measure`` (null measures skipped).

    ``tie_breaks`` order rows of equal measure; each extreme is one row.
    """
    rows = report.where(F.col(measure).isNotNull())
    w_hi = Window.partitionBy(F.lit(0)).orderBy(F.col(measure).desc(), *tie_breaks)
    w_lo = Window.partitionBy(F.lit(0)).orderBy(F.col(measure).asc(), *tie_breaks)
    ranked = rows.select(*columns, F.row_number().over(w_hi).alias("_hi"), F.row_number().over(w_lo).alias("_lo"))
    return ranked.where((F.col("_hi") == 1) | (F.col("_lo") == 1)).select(
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("_hi") == 1, F.lit("highest")),
                    F.when(F.col("_lo") == 1, F.lit("lowest")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("extreme"),
        *columns,
    ).orderBy("extreme")


def extreme_default_segments(segments: DataFrame) -> DataFrame:
    """The riskiest and the safest income-by-education segment."""
    ties = [F.col("applications").desc(), F.col("income_band").asc_nulls_last(), F.col("education").asc_nulls_last()]
    return extremes(
        segments, "default_rate_pct", ties, ["income_band", "education", "applications", "default_rate_pct"]
    )


def extreme_leverage_segments(exposure: DataFrame) -> DataFrame:
    """The product-by-income cells with the highest and lowest mean credit-to-income."""
    ties = [F.col("loans").desc(), F.col("contract_type").asc_nulls_last(), F.col("income_band").asc_nulls_last()]
    return extremes(
        exposure,
        "avg_credit_to_income",
        ties,
        ["contract_type", "income_band", "loans", "avg_credit_to_income", "default_rate_pct"],
    )


def product_risk_matrix(applications: DataFrame) -> DataFrame:
    """Default % with income bands as rows and the two contract types as columns."""
    cells = []
    for label, prefix in ((CASH_LOANS, "cash"), (REVOLVING_LOANS, "revolving")):
        is_type = F.col("contract_type") == F.lit(label)
        cells += [
            count_where(is_type).alias(f"{prefix}_applications"),
            F.sum(F.when(is_type, F.col("is_default"))).alias(f"_{prefix}_defaults"),
        ]
    grid = applications.groupBy("income_band").agg(*cells)
    return grid.select(
        "income_band",
        "cash_applications",
        rate(F.col("_cash_defaults"), F.nullif(F.col("cash_applications"), F.lit(0)), 2, percent=True).alias(
            "cash_default_rate_pct"
        ),
        "revolving_applications",
        rate(F.col("_revolving_defaults"), F.nullif(F.col("revolving_applications"), F.lit(0)), 2, percent=True).alias(
            "revolving_default_rate_pct"
        ),
    ).orderBy(F.col("income_band").asc_nulls_last())


def exposure_concentration(applications: DataFrame) -> DataFrame:
    """Exposure, share of the book and default % per contract type."""
    per_type = applications.groupBy("contract_type").agg(
        row_count().alias("loans"),
        F.sum("credit_amount").alias("_exposure"),
        F.sum("is_default").alias("_defaults"),
    )
    book = F.sum("_exposure").over(_whole(per_type))
    share = F.when(book != 0, F.round(F.col("_exposure").cast("double") * 100.0 / book.cast("double"), 2))
    return per_type.select(
        "contract_type",
        "loans",
        F.round(F.col("_exposure"), 0).cast(MONEY_TOTAL).alias("total_exposure"),
        share.alias("exposure_share_pct"),
        rate(F.col("_defaults"), F.col("loans"), 2, percent=True).alias("default_rate_pct"),
    ).orderBy(F.col("total_exposure").desc_nulls_last(), F.col("contract_type").asc_nulls_last())


def thin_file_split(flagged_profile: DataFrame) -> DataFrame:
    """Split never-late applicants into those with paid records and those with none."""
    never_late = flagged_profile.where(F.col("late_payment_rate") == 0)
    group = F.when(F.col("has_paid_history"), F.lit("Paid, never late")).otherwise(F.lit("No paid payment record"))
    report = default_rate_report(never_late.withColumn("group_name", group), ["group_name"], "applicants")
    return report.select("group_name", "applicants", "defaults", "default_rate_pct").orderBy("group_name")


def manual_review_queue(profile: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Applicants late on more than ``threshold`` of their paid installments; no demographics."""
    return profile.where(F.col("late_payment_rate") > F.lit(threshold)).select(
        "application_id", "late_payment_rate", "prior_credit_count", "external_debt"
    )


def pool_adjacent_violators(bands: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent blocks until default rate never falls with rank (pandas, few rows)."""
    blocks: list[dict] = []
    for row in bands.sort_values("band_rank").itertuples(index=False):
        blocks.append(
            {"first_rank": row.band_rank, "last_rank": row.band_rank, "bands": [row.late_payment_band],
             "applicants": row.applicants, "defaults": row.defaults}
        )
        while len(blocks) > 1 and (
            blocks[-1]["defaults"] * blocks[-2]["applicants"] < blocks[-2]["defaults"] * blocks[-1]["applicants"]
        ):
            last = blocks.pop()
            prev = blocks[-1]
            prev["last_rank"] = last["last_rank"]
            prev["bands"] += last["bands"]
            prev["applicants"] += last["applicants"]
            prev["defaults"] += last["defaults"]
    out = pd.DataFrame(
        {
            "first_rank": [b["first_rank"] for b in blocks],
            "last_rank": [b["last_rank"] for b in blocks],
            "bands": [" + ".join(b["bands"]) for b in blocks],
            "applicants": [b["applicants"] for b in blocks],
            "defaults": [b["defaults"] for b in blocks],
        }
    )
    out["default_rate"] = out["defaults"] / out["applicants"]
    return out


def monotone_late_band_pooling(credit_history: DataFrame) -> DataFrame:
    """Pool adjacent late-payment bands into a ladder whose default rate never falls.

    The mart has at most four rows (one per band), so the sequential pooling
    runs in pandas over that bounded group.
    """
    ranked = credit_history.select(
        "late_payment_band", rank_of(F.col("late_payment_band"), LATE_BAND_ORDER).alias("band_rank"),
        "applicants", "defaults",
    ).where(F.col("band_rank").isNotNull())
    schema = "first_rank long, last_rank long, bands string, applicants long, defaults long, default_rate double"
    return ranked.groupBy(F.lit(0).alias("_all")).applyInPandas(
        lambda pdf: pool_adjacent_violators(pdf), schema
    ).orderBy("first_rank")


# Payment-record analyses


def applicant_buckets(stg_inst: DataFrame, applicant_keys: DataFrame) -> DataFrame:
    """Payment records per (modelled applicant, days-past-due bucket).

    Records are counted before the join, at most six rows per applicant, so an
    applicant who owns a large share of all payments weighs no more than others in it.
    """
    bucket = delinquency_bucket(F.col("days_late")).alias("delinquency_bucket")
    counted = stg_inst.groupBy("application_id", bucket).agg(row_count().alias("records"))
    return counted.join(applicant_keys.select("application_id"), "application_id", "inner")


def delinquency_bucket_distribution(buckets: DataFrame) -> DataFrame:
    """Records, distinct applicants and share of records per days-past-due bucket."""
    per_bucket = buckets.groupBy("delinquency_bucket").agg(
        F.sum("records").alias("records"), row_count().alias("applicants")
    )
    total = F.sum("records").over(_whole(per_bucket))
    return per_bucket.select(
        "delinquency_bucket",
        "records",
        "applicants",
        F.round(F.col("records").cast("double") * 100.0 / total.cast("double"), 2).alias("share_pct"),
    ).orderBy(rank_of(F.col("delinquency_bucket"), DELINQUENCY_SEVERITY))


def delinquency_by_income_band(buckets: DataFrame, applicants: DataFrame) -> DataFrame:
    """Records per income band and days-past-due bucket, with each bucket's share of the band."""
    joined = buckets.join(
        applicants.select("application_id", "income_band"), "application_id", "inner"
    )
    cells = joined.groupBy("income_band", "delinquency_bucket").agg(F.sum("records").alias("records"))
    band_total = F.sum("records").over(Window.partitionBy("income_band"))
    return cells.select(
        "income_band",
        "delinquency_bucket",
        "records",
        F.round(F.col("records").cast("double") * 100.0 / band_total.cast("double"), 2).alias("band_share_pct"),
    ).orderBy(F.col("income_band").asc_nulls_last(), rank_of(F.col("delinquency_bucket"), DELINQUENCY_SEVERITY))


def worst_bucket_default_rate(buckets: DataFrame, applications: DataFrame) -> DataFrame:
    """Default % by each applicant's most severe days-past-due bucket ('No installments' if none)."""
    severity = rank_of(F.col("delinquency_bucket"), DELINQUENCY_SEVERITY)
    worst = buckets.groupBy("application_id").agg(F.max(severity).alias("_worst"))
    labels = F.array(*[F.lit(b) for b in DELINQUENCY_SEVERITY])
    per_app = applications.select("application_id", "is_default").join(worst, "application_id", "left")
    per_app = per_app.withColumn(
        "worst_bucket",
        F.when(F.col("_worst").isNull(), F.lit("No installments")).otherwise(F.element_at(labels, F.col("_worst").cast("int"))),
    )
    report = default_rate_report(per_app, ["worst_bucket"], "applicants")
    order = F.coalesce(rank_of(F.col("worst_bucket"), DELINQUENCY_SEVERITY), F.lit(0))
    return report.orderBy(order).select("worst_bucket", "applicants", "defaults", "default_rate_pct")


def default_by_age_band(applications: DataFrame) -> DataFrame:
    """Default % per age band, riskiest first."""
    report = default_rate_report(applications, ["age_band"])
    return order_report(report, "default_rate_pct", ["age_band"]).select(
        "age_band", "applications", "defaults", "default_rate_pct"
    )


def credit_history_risk_by_product(profile_with_product: DataFrame) -> DataFrame:
    """Default % and mean prior credits per late-payment band within each contract type."""
    banded = banded_profile(profile_with_product)
    report = banded.groupBy("contract_type", "late_payment_band").agg(
        row_count().alias("applicants"),
        F.sum("is_default").alias("defaults"),
        mean(F.col("prior_credit_count"), 1).cast("double").alias("avg_prior_credits"),
    )
    return report.select(
        "contract_type",
        "late_payment_band",
        "applicants",
        "defaults",
        rate(F.col("defaults"), F.col("applicants"), 2, percent=True).alias("default_rate_pct"),
        "avg_prior_credits",
    ).orderBy(F.col("contract_type").asc_nulls_last(), rank_of(F.col("late_payment_band"), LATE_BAND_ORDER))


def default_by_bureau_overdue(applications: DataFrame, bureau_roll: DataFrame) -> DataFrame:
    """Default % of applicants with no bureau record, never overdue, or overdue elsewhere now."""
    per_app = applications.select("application_id", "is_default").join(
        bureau_roll.select("application_id", "max_days_overdue", F.lit(True).alias("_has_bureau")),
        "application_id",
        "left",
    )
    status = (
        F.when(F.col("_has_bureau").isNull(), F.lit("No bureau record"))
        .when(F.col("max_days_overdue") > 0, F.lit("Overdue elsewhere"))
        .otherwise(F.lit("Not overdue"))
    )
    report = default_rate_report(per_app.withColumn("status", status), ["status"], "applicants")
    return report.select("status", "applicants", "defaults", "default_rate_pct").orderBy("status")


def bureau_status_summary(fct_bureau: DataFrame) -> DataFrame:
    """Credits, applicants and amounts per external credit status (exact text)."""
    per_app = fct_bureau.groupBy("credit_status", "application_id").agg(
        row_count().alias("credits"),
        F.sum("credit_sum").alias("credit_sum"),
        total_or_zero(F.col("credit_debt")).alias("credit_debt"),
        total_or_zero(F.col("credit_overdue")).alias("credit_overdue"),
    )
    return per_app.groupBy("credit_status").agg(
        F.sum("credits").alias("credits"),
        row_count().alias("applicants"),
        F.sum("credit_sum").cast(MONEY_TOTAL).alias("total_credit_sum"),
        F.sum("credit_debt").cast(MONEY_TOTAL).alias("total_credit_debt"),
        F.sum("credit_overdue").cast(MONEY_TOTAL).alias("total_credit_overdue"),
    ).orderBy(F.col("credit_status").asc_nulls_last())


def bureau_credit_type_exposure(fct_bureau: DataFrame) -> DataFrame:
    """Outstanding debt, overdue amounts and overdue share per external credit type."""
    per_type = fct_bureau.groupBy("credit_type").agg(
        row_count().alias("credits"),
        count_where(F.col("credit_status") == "Active").alias("active_credits"),
        total_or_zero(F.col("credit_debt")).cast(MONEY_TOTAL).alias("total_credit_debt"),
        total_or_zero(F.col("credit_overdue")).cast(MONEY_TOTAL).alias("total_credit_overdue"),
    )
    share = F.when(
        F.col("total_credit_debt") > 0,
        F.round(F.col("total_credit_overdue").cast("double") * 100.0 / F.col("total_credit_debt").cast("double"), 2),
    )
    return per_type.withColumn("overdue_share_pct", share).orderBy(F.col("credit_type").asc_nulls_last())


def late_rate_by_segment(flagged_profile: DataFrame) -> DataFrame:
    """Mean zero-filled late-payment rate and paid-history coverage per income band and education."""
    return flagged_profile.groupBy("income_band", "education").agg(
        row_count().alias("applicants"),
        count_where(F.col("has_paid_history")).alias("with_history"),
        # Rates carry 4 places; averaging them as exact decimals keeps halves exact.
        mean(F.col("late_payment_rate").cast("decimal(10,4)"), 4).cast("double").alias("avg_late_payment_rate"),
    ).orderBy(F.col("income_band").asc_nulls_last(), F.col("education").asc_nulls_last())


def default_by_region_rating(applications: DataFrame) -> DataFrame:
    """Default % and exposure per home-region rating."""
    return applications.groupBy("region_rating").agg(
        row_count().alias("applications"),
        F.sum("is_default").alias("defaults"),
        F.round(F.sum("credit_amount"), 0).cast(MONEY_TOTAL).alias("total_exposure"),
    ).select(
        "region_rating",
        "applications",
        "defaults",
        rate(F.col("defaults"), F.col("applications"), 2, percent=True).alias("default_rate_pct"),
        "total_exposure",
    ).orderBy(F.col("region_rating").asc_nulls_last())


def employment_status(raw_days_employed: Column) -> Column:
    """'Not employed' for the raw sentinel, 'Unknown' when missing, else 'Employed'."""
    return (
        F.when(raw_days_employed == F.lit(NOT_EMPLOYED_SENTINEL), F.lit("Not employed"))
        .when(raw_days_employed.isNull(), F.lit("Unknown"))
        .otherwise(F.lit("Employed"))
    )


def default_by_employment_status(applications_with_status: DataFrame) -> DataFrame:
    """Default % and mean credit-to-income by raw employment status."""
    return applications_with_status.groupBy("status").agg(
        row_count().alias("applications"),
        F.sum("is_default").alias("defaults"),
        mean(F.col("credit_to_income_ratio"), 2).cast(MONEY_TOTAL).alias("avg_credit_to_income"),
    ).select(
        "status",
        "applications",
        "defaults",
        rate(F.col("defaults"), F.col("applications"), 2, percent=True).alias("default_rate_pct"),
        "avg_credit_to_income",
    ).orderBy("status")


# Affordability and roll rates

# Upper limits (inclusive) of the share of income that an annuity takes, with the band's label.
ANNUITY_BANDS = [(0.10, "Up to 10%"), (0.20, "10-20%"), (0.30, "20-30%")]


def annuity_burden_bands(applications: DataFrame) -> DataFrame:
    """Default % by the share of income that the loan's annuity takes."""
    ratio = F.col("annuity_to_income_ratio")
    label = F.when(ratio.isNull(), F.lit("Unknown"))
    for limit, name in ANNUITY_BANDS:
        label = label.when(ratio <= F.lit(str(limit)).cast("decimal(3,2)"), F.lit(name))
    banded = applications.withColumn("annuity_band", label.otherwise(F.lit("Over 30%")))
    report = default_rate_report(banded, ["annuity_band"])
    return report.select("annuity_band", "applications", "defaults", "default_rate_pct")


def debt_to_income(debt: Column, income: Column) -> Column:
    """External debt relative to income, rounded like the other affordability ratios."""
    # Quotients of wider decimals keep too few places.
    return safe_ratio(debt.try_cast(MONEY), income, 3)


def bureau_debt_to_income(applicants: DataFrame, bureau_roll: DataFrame) -> DataFrame:
    """External debt relative to income per income band, beside the raw debt and default %.

    Each applicant's ratio counts once in the mean, so a few very indebted applicants
    weigh no more than others.
    """
    debts = bureau_roll.select("application_id", "total_credit_debt")
    joined = applicants.join(debts, "application_id", "left").withColumn("external_debt", zero_fill(F.col("total_credit_debt")))
    return (
        joined.withColumn("debt_to_income", debt_to_income(F.col("external_debt"), F.col("income_total")))
        .groupBy("income_band")
        .agg(
            row_count().alias("applicants"),
            mean(F.col("external_debt"), 0).cast(MONEY_TOTAL).alias("avg_external_debt"),
            mean(F.col("debt_to_income"), 2).cast(MONEY_TOTAL).alias("avg_debt_to_income"),
            F.sum("is_default").cast("long").alias("defaults"),
        )
        .withColumn("default_rate_pct", rate(F.col("defaults"), F.col("applicants"), 2, percent=True))
    )


def loan_halves(stg_inst: DataFrame) -> DataFrame:
    """Largest days late over the earlier and over the later half of each applicant's prior loans.

    Loans are ordered by their first due day, then by id. The middle is found from counts per
    day, so an applicant with very many loans is not sorted in one task; only loans that
    start on the middle day itself are ranked.
    """
    loans = (
        stg_inst.where("days_late is not null and prev_loan_id is not null")
        .groupBy("application_id", "prev_loan_id")
        .agg(F.min("days_due").alias("start"), F.max("days_late").alias("worst"))
    )
    applicant = Window.partitionBy("application_id")
    earlier_days = applicant.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    days = loans.groupBy("application_id", "start").agg(row_count().alias("loans"))
    wanted = F.floor(F.sum("loans").over(applicant) / 2) - F.coalesce(F.sum("loans").over(earlier_days), F.lit(0))
    days = days.withColumn("first_half", F.greatest(F.lit(0), F.least(wanted, "loans")))
    placed = loans.join(days, ["application_id", "start"])
    divided = F.col("first_half").between(1, F.col("loans") - 1)
    rank = F.row_number().over(Window.partitionBy("application_id", "start").orderBy("prev_loan_id"))
    halves = placed.where(~divided).withColumn("earlier", F.col("first_half") > 0).unionByName(
        placed.where(divided).withColumn("earlier", rank <= F.col("first_half"))
    )
    worst = [F.max(F.when(side, F.col("worst"))) for side in (F.col("earlier"), ~F.col("earlier"))]
    return halves.groupBy("application_id").agg(worst[0].alias("earlier_worst"), worst[1].alias("later_worst")).where("earlier_worst is not null")


def delinquency_roll_rates(stg_inst: DataFrame, applicant_keys: DataFrame) -> DataFrame:
    """How many applicants pay their later prior loans worse than their earlier ones, per earlier bucket and in all."""
    applicants = loan_halves(stg_inst).join(applicant_keys.select("application_id"), "application_id")
    earlier, later = (delinquency_bucket(F.col(c)) for c in ("earlier_worst", "later_worst"))
    step = rank_of(later, DELINQUENCY_SEVERITY) - rank_of(earlier, DELINQUENCY_SEVERITY)
    moves = applicants.select(F.explode(F.array(earlier, F.lit("All"))).alias("earlier_bucket"), step.alias("step"))
    return (
        moves.groupBy("earlier_bucket")
        .agg(
            row_count().alias("applicants"),
            count_where(F.col("step") < 0).alias("improved"),
            count_where(F.col("step") == 0).alias("unchanged"),
            count_where(F.col("step") > 0).alias("worsened"),
        )
        .withColumn("worsened_pct", F.round(F.lit(100.0) * F.col("worsened") / F.col("applicants"), 2))
    )
