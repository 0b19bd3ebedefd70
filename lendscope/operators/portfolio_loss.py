"""How much credit could default in a bad outcome, by simulating the whole portfolio many times.

The exact distribution of a sum of many unequal loans has no short form, and a normal curve
misjudges small portfolios and those with a few very large loans. So every scenario decides for
each loan whether it defaults. Loans of equal amount and rate are drawn together, so work grows
with the distinct pairs and not with the loans. Tasks return only one total for each scenario.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: With so many scenarios, the chance of staying below a reported loss is off by at most 0.008
#: at the median and 0.0016 at the 99th percentile (five standard errors).
SCENARIOS = 100_000

PERCENTILES = [50, 90, 95, 99]

#: Losses are added up in whole thousandths, so that the order of adding can't change them.
UNITS = 1000


def scenario_losses(loans: DataFrame, scenarios: int = SCENARIOS, seed: int = 7) -> DataFrame:
    """Total loss of ``loans`` (``units``, ``rate``, ``loans``) in each scenario; no rows without loans.

    Draws depend only on the seed and on a group's amount and rate, so reruns and recomputed
    tasks agree however the rows are dealt.
    """

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, drawn = np.zeros(scenarios, np.int64), False
        for batch in batches:
            units, rates, counts = (batch.column(c).to_numpy() for c in ("units", "rate", "loans"))
            for amount, rate, key, count in zip(units, rates, rates.view(np.uint64), counts, strict=True):
                draws = np.random.default_rng([seed, int(amount) & (2**64 - 1), int(key)])
                totals += amount * draws.binomial(count, rate, scenarios)
                drawn = True
        if drawn:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(scenarios)), pa.array(totals)], names=["scenario", "units"])

    return loans.mapInArrow(simulate, "scenario long, units long").groupBy("scenario").agg(F.sum("units").alias("units"))


def portfolio_loss_distribution(screened: DataFrame, percentiles: list[int] | None = None, scenarios: int = SCENARIOS) -> DataFrame:
    """Loss that the portfolio stays within at each percentile, beside the expected loss.

    ``screened`` has a ``credit_amount`` and an ``expected_default_rate`` per application; those
    that lack either are left out. Applications default independently and lose their whole credit.
    """
    known = screened.where("credit_amount IS NOT NULL AND expected_default_rate IS NOT NULL").select(
        F.round(F.col("credit_amount") * UNITS).cast("long").alias("units"),
        # Adding 0 makes one zero of the two that floating point has.
        (F.least(F.greatest(F.col("expected_default_rate"), F.lit(0.0)), F.lit(1.0)) + 0.0).alias("rate"),
    )
    loans = known.groupBy("units", "rate").agg(F.count("*").alias("loans"))
    expected = loans.agg(F.sum("loans").alias("applications"), (F.sum(F.col("units") * F.col("rate") * F.col("loans")) / UNITS).alias("expected_loss"))
    wanted = percentiles or PERCENTILES
    at = [F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY units)") for p in wanted]
    rows = F.array(*(F.struct(F.lit(p).cast("long").alias("percentile"), (x / UNITS).alias("loss")) for p, x in zip(wanted, at, strict=True)))
    losses = scenario_losses(loans, scenarios).agg(rows.alias("rows")).select(F.inline("rows"))
    # Both sides are sums over everything: one row, and one per percentile.
    return losses.join(F.broadcast(expected), F.col("applications") > 0).select("percentile", "applications", "expected_loss", "loss")
