"""Simulated losses against the exact distribution of small made-up portfolios."""

from collections import defaultdict
from decimal import Decimal

from lendscope.operators.portfolio_loss import portfolio_loss_distribution
from lendscope.plans import jobs

SCREENED = "credit_amount decimal(24,9), expected_default_rate double, loss string"


def exact(loans):
    """Probability of every total, by adding one loan after another."""
    chances = {0: 1.0}
    for amount, rate in loans:
        after = defaultdict(float)
        for total, chance in chances.items():
            after[total] += chance * (1 - rate)
            after[total + amount] += chance * rate
        chances = after
    return chances


def losses(spark, loans):
    rows = [(None if amount is None else Decimal(amount), rate, "x") for amount, rate in loans]
    return portfolio_loss_distribution(spark.createDataFrame(rows, SCREENED)).orderBy("percentile").collect()


def test_losses_match_the_exact_distribution(spark):
    loans = [(100, 0.1)] * 6 + [(250, 0.3), (900, 0.02), (40, 0.5), (40, 0.05), (0, 0.5), (-30, 0.2), (77, 1.0), (500, 0.0)]
    found = losses(spark, [*loans, (None, 0.5), (10**6, None)])
    chances = exact(loans)
    assert [r.percentile for r in found] == [50, 90, 95, 99]
    assert [r.loss for r in found] == sorted(r.loss for r in found)
    for r in found:
        assert r.applications == len(loans)
        assert abs(r.expected_loss - sum(a * p for a, p in loans)) < 1e-9
        error = 0.002 if r.percentile == 99 else 0.01
        assert sum(c for total, c in chances.items() if total < r.loss) <= r.percentile / 100 + error
        assert sum(c for total, c in chances.items() if total <= r.loss) >= r.percentile / 100 - error


def test_rates_are_limited_and_reruns_agree(spark):
    assert {r.loss for r in losses(spark, [(10, 1.5), (5, -0.5)])} == {10.0}
    loans = [(amount, 0.2) for amount in range(1, 60)]
    assert losses(spark, loans) == losses(spark, loans[::-1])


def test_no_known_application_gives_no_rows(spark):
    assert losses(spark, [(None, 0.5), (5, None)]) == []


def test_held_out_applications(spark, data_root):
    small = f"{data_root}/sf0.001"
    found = jobs.portfolio_loss_distribution(spark, small).collect()
    known = jobs.screen_new_applications(spark, small).where("expected_default_amount IS NOT NULL").collect()
    assert {r.applications for r in found} == {len(known)}
    assert all(abs(r.expected_loss - sum(k.expected_default_amount for k in known)) < 1e-3 for r in found)
