"""Settlement, arrears moves and lending rules on small made-up rows; expected values are worked out by hand."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from lendscope.operators import policy, repayment

RECORD = (
    "prev_loan_id long, application_id long, installment_number long, installment_version long, days_due long, "
    "days_paid long, amount_due decimal(24,9), amount_paid decimal(24,9)"
)


def records(spark, rows):
    """Staged payment records from (loan, installment, due day, pay day, amount paid), 100 being due."""
    rows = [(loan, 1, number, 1, due, day, D(100), None if paid is None else D(paid)) for loan, number, due, day, paid in rows]
    return spark.createDataFrame(rows, RECORD).withColumn("days_late", F.col("days_paid") - F.col("days_due"))


def test_settlement_adds_up_split_payments(spark):
    rows = [
        # Half before the due day, a little after it, the rest on two records of one day.
        (1, 1, -50, -55, "50"), (1, 1, -50, -48, "20"), (1, 1, -50, -40, "15"), (1, 1, -50, -40, "15.000000001"),
        # A record loaded twice counts once, so half is still owed.
        (1, 2, -20, -20, "50"), (1, 2, -20, -20, "50"),
        # Paid on an unknown day: nothing is owed, but no day settled it.
        (1, 3, -10, None, "100"),
        # A day without an amount settles nothing.
        (1, 4, -5, -5, None),
    ]
    found = {r.installment_number: tuple(r)[4:] for r in repayment.installment_settlement(records(spark, rows)).collect()}
    assert found == {
        1: (-50, D(100), D("100.000000001"), D(0), -40, 10),
        2: (-20, D(100), D(50), D(50), None, None),
        3: (-10, D(100), D(100), D(0), None, None),
        4: (-5, D(100), D(0), D(100), None, None),
    }


def test_settlement_keeps_the_smallest_amounts_owed(spark):
    found = repayment.installment_settlement(records(spark, [(1, 1, 0, 0, "99.999999999")])).first()
    assert (found.outstanding, found.settled_day) == (D("0.000000001"), None)


def moves(df):
    return {(r.from_bucket, r.to_bucket): (r.moves, r.loans, r.move_share) for r in repayment.delinquency_migration(df).collect()}


def test_arrears_moves_of_two_loans(spark):
    current, first, second = "On time / Early", "1-30 DPD", "31-60 DPD"
    rows = [
        # Looked at on days 0, 30, 60, 90 and 120. The first installment is open on days 30 and 60.
        (1, 1, 0, 61, "100"), (1, 2, 30, 30, "100"), (1, 3, 95, 95, "100"),
        # Looked at on days 0 and 30; paid on the day of the second look, so never seen in arrears.
        (2, 1, 0, 30, "100"),
        # All on one day: a single look, no move. An unpaid record has no lateness.
        (3, 1, 5, 5, "100"), (3, 2, 50, None, None),
    ]
    expected = {
        (current, first): (1, 1, 1 / 3),
        (first, second): (1, 1, 1.0),
        (second, current): (1, 1, 1.0),
        (current, current): (2, 2, 2 / 3),
    }
    assert moves(records(spark, rows)) == expected
    assert moves(records(spark, rows + rows)) == expected
    assert moves(records(spark, [])) == {}


def test_approval_cutoffs(spark):
    rows = [(0.0, 0, D(10)), (0.0, 1, None), (0.2, 0, D(5)), (1.0, 1, D(7))]
    profile = spark.createDataFrame(rows, "late_payment_rate double, is_default long, credit_amount decimal(24,9)")
    found = sorted(tuple(r) for r in policy.approval_cutoffs(profile).collect())
    assert found == [
        (0.0, 2, 2, D(10), 1, 1, 0.5, 0.5, 0.5),
        (0.2, 3, 1, D(15), 1, 1, 1 / 3, 1.0, 0.5),
        (1.0, 4, 0, D(22), 2, 0, 0.5, None, 0.0),
    ]


def test_fair_lending_counts_a_missing_value_as_a_group(spark):
    rows = [("F", 0, True), ("F", 0, False), ("M", 1, True), ("M", 1, True), (None, 0, False)]
    people = spark.createDataFrame(rows, "gender string, is_default long, late boolean")
    found = {r.value: tuple(r)[2:] for r in policy.fair_lending_monitor(people, F.col("late"), ["gender"]).collect()}
    assert found == {
        # Half of F passes, and a third of the others.
        "F": (2, 1, 0.5, 0.5 / (1 / 3), 2, 0.5, 0.0),
        "M": (2, 2, 1.0, 0.0, 0, None, 1.0),
        None: (1, 0, 0.0, 1 / 0.25, 1, 0.0, None),
    }


def test_segments_must_be_worse_than_each_broader_one(spark):
    # Of 100 applicants, 10 default: 8 of the 10 renters who are single, and 2 of the 80 owners.
    groups = [("Rented", "Single", 8, 1), ("Rented", "Single", 2, 0), ("Rented", "Married", 10, 0), ("Owned", "Married", 2, 1), ("Owned", "Married", 78, 0)]
    rows = [(housing, family, default) for housing, family, n, default in groups for _ in range(n)]
    people = spark.createDataFrame(rows, "housing_type string, family_status string, is_default long")
    same = {c: F.lit(None).cast("string") for c in policy.SEGMENT_ATTRIBUTES if c not in people.columns}
    found = {r.segment: (r.applications, r.defaults, r.default_rate) for r in policy.risk_segment_search(people.withColumns(same)).collect()}
    # Single renters are all the singles there are, so that pair says no more than "single".
    assert found == {"family_status=Single": (10, 8, 0.8), "housing_type=Rented": (20, 8, 0.4)}
    assert policy.risk_segment_search(people.withColumns(same).withColumn("is_default", F.lit(0))).isEmpty()


def test_cube_tells_missing_values_from_subtotals(spark):
    rows = [(1, "Cash loans", None, 1, D(10), D("1.5")), (2, "Cash loans", "Higher education", 0, D(20), None)]
    people = spark.createDataFrame(rows, "application_id long, contract_type string, education string, is_default long, credit_amount decimal(24,9), credit_to_income_ratio decimal(24,9)")
    people = people.withColumns({c: F.lit("all") for c in policy.CUBE_ATTRIBUTES if c not in people.columns})
    # The first applicant paid 5 and 95 days late and once not at all; the second has no record.
    paid = spark.createDataFrame([(1, 5), (1, 95), (1, None)], "application_id long, days_late long")
    cube = policy.metric_cube(people, policy.payment_bucket_counts(paid))
    assert cube.select("grouped_by").distinct().count() == 32
    by_education = {r.education: (r.applications, r.default_rate, r.avg_credit_to_income, r.paid_records, r.late_payment_rate) for r in cube.where("grouped_by = 'education'").collect()}
    assert by_education == {None: (1, 1.0, D("1.5"), 2, 1.0), "Higher education": (1, 0.0, None, 0, None)}
    total = cube.where("grouped_by = ''").collect()
    assert [(r.applications, r.defaults, r.total_exposure, r.dpd_1_30, r.dpd_over_90) for r in total] == [(2, 1, D(30), 1, 1)]
