"""How prior loans were repaid over time: settlement of installments and moves between arrears buckets.

A single payment record misjudges an installment that was paid in parts. Here records are first
reduced to one row per installment or due day and pay day, so copies count once and a loan with
very many records shrinks inside each task before its days are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.bands import DELINQUENCY_BUCKETS, delinquency_bucket
from lendscope.functions.casts import MONEY_TOTAL

INSTALLMENT = ["prev_loan_id", "application_id", "installment_number", "installment_version"]
LOAN = ["prev_loan_id", "application_id"]

#: Days between two looks at a loan.
STEP_DAYS = 30

#: The bucket of a loan that owes nothing.
CURRENT_BUCKET = DELINQUENCY_BUCKETS[0][1]


def installment_settlement(stg_inst: DataFrame) -> DataFrame:
    """When each scheduled installment was paid in full, and what is still owed.

    Equal records count once. The amount due is repeated on each part of a split payment, so the
    largest is taken and never a sum. Payments without a day reduce what is owed but settle nothing.
    """
    pay_day = F.when(F.col("amount_paid").isNotNull(), F.col("days_paid")).alias("pay_day")
    days = stg_inst.distinct().groupBy(*INSTALLMENT, pay_day).agg(
        F.min("days_due").alias("days_due"), F.max("amount_due").alias("amount_due"), F.sum("amount_paid").alias("paid")
    )
    installment = Window.partitionBy(*INSTALLMENT)
    so_far = installment.orderBy("pay_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumns({
        "paid_so_far": F.sum(F.when(F.col("pay_day").isNotNull(), F.col("paid"))).over(so_far),
        "whole_due": F.max("amount_due").over(installment),
    })
    settled = days.groupBy(*INSTALLMENT).agg(
        F.min("days_due").alias("days_due"),
        F.max("amount_due").alias("amount_due"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY_TOTAL).alias("total_paid"),
        F.min(F.when(F.col("paid_so_far") >= F.col("whole_due"), F.col("pay_day"))).alias("settled_day"),
    )
    # With 36 digits, the difference keeps all 9 decimal places.
    owed = F.col("amount_due") - F.col("total_paid").cast("decimal(36,9)")
    return settled.select(
        *INSTALLMENT,
        "days_due",
        "amount_due",
        "total_paid",
        F.when(owed < 0, F.lit(0)).otherwise(owed).cast(MONEY_TOTAL).alias("outstanding"),
        "settled_day",
        (F.col("settled_day") - F.col("days_due")).alias("days_to_settle"),
    )


def _arrears_steps(stg_inst: DataFrame) -> DataFrame:
    """The looks at each loan on which it owes something, with its bucket, and its first look.

    A loan is looked at on its first due day (step 0) and every 30 days after, until all is due
    and paid (``last_step``). Looks without arrears need no row, so long quiet loans stay small.
    """
    # Of records due on one day, the one paid last is open for as long as any of them.
    dues = stg_inst.where(F.col("days_late").isNotNull()).groupBy(*LOAN, "days_due").agg(F.max("days_paid").alias("days_paid"))
    loan = Window.partitionBy(*LOAN)
    dues = dues.withColumns({
        "first_due": F.min("days_due").over(loan),
        "last_day": F.max(F.greatest("days_due", "days_paid")).over(loan),
    })
    steps_until = lambda day: (F.col(day) - F.col("first_due")) / STEP_DAYS
    opened, closed = F.floor(steps_until("days_due")) + 1, F.ceil(steps_until("days_paid")) - 1
    open_steps = F.when(opened <= closed, F.sequence(opened, closed)).otherwise(F.array().cast("array<bigint>"))
    first_step = F.when(F.col("days_due") == F.col("first_due"), F.array(F.lit(0).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    looks = dues.select(*LOAN, "first_due", "days_due", F.ceil(steps_until("last_day")).alias("last_step"), F.explode(F.concat(first_step, open_steps)).alias("step"))
    oldest = looks.groupBy(*LOAN, "step").agg(F.min("days_due").alias("oldest_due"), F.min("first_due").alias("first_due"), F.min("last_step").alias("last_step"))
    past_due = F.col("first_due") + F.col("step") * STEP_DAYS - F.col("oldest_due")
    return oldest.select(*LOAN, "step", "last_step", delinquency_bucket(past_due).alias("bucket"))


def delinquency_migration(stg_inst: DataFrame) -> DataFrame:
    """Moves of prior loans between days-past-due buckets from one 30-day look to the next.

    Staying in a bucket is a move too. Unpaid records, which have no lateness yet, are left out.
    """
    in_order = Window.partitionBy(*LOAN).orderBy("step")
    steps = _arrears_steps(stg_inst).withColumns({
        "before": F.when(F.lag("step").over(in_order) == F.col("step") - 1, F.lag("bucket").over(in_order)).otherwise(F.lit(CURRENT_BUCKET)),
        "cured": F.when(F.lead("step").over(in_order) == F.col("step") + 1, F.lit(0)).otherwise(F.lit(1)).cast("long"),
    })
    move = lambda before, after, times: F.struct(before.alias("from_bucket"), after.alias("to_bucket"), times.cast("long").alias("moves"))
    current, bucket = F.lit(CURRENT_BUCKET), F.col("bucket")
    # All moves of a loan start out as quiet ones; each move into or out of arrears takes the place of one.
    moves = F.when(F.col("step") == 0, F.array(move(current, current, F.col("last_step")))).otherwise(
        F.array(move(F.col("before"), bucket, F.lit(1)), move(bucket, current, F.col("cured")), move(current, current, -1 - F.col("cured")))
    )
    per_loan = steps.select(*LOAN, F.inline(moves)).groupBy(*LOAN, "from_bucket", "to_bucket").agg(F.sum("moves").alias("moves"))
    counts = per_loan.where("moves > 0").groupBy("from_bucket", "to_bucket").agg(F.sum("moves").alias("moves"), F.count("*").alias("loans"))
    share = F.col("moves").cast("double") / F.sum("moves").over(Window.partitionBy("from_bucket"))
    return counts.withColumn("move_share", share)
