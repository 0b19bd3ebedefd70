"""Risk analyses on the small hand-made portfolio; all expected values are worked out by hand from its rows."""

from decimal import Decimal as D

import pytest
from fixtures import write_raw

from lendscope.operators import quality
from lendscope.plans import jobs
from lendscope.plans.model import CreditModel


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_raw(spark, str(tmp_path_factory.mktemp("by-hand")))


# Eight applicants, three of whom default. Never late: 1, 4, 6, 7, 8 (7 defaults). Late on a tenth of
# their installments: 2 (defaults); on a quarter: 3; on all: 5 (defaults).
EXPECTED = {
    jobs.risk_lift: [
        ("10-25% late", 1, 0, 0.0, 0.0, 0.0),
        ("No late payments", 5, 1, 0.2, 1.0, 0.2 / 0.375),
        ("Over 25% late", 1, 1, 1.0, 5.0, 1 / 0.375),
        ("Up to 10% late", 1, 1, 1.0, 5.0, 1 / 0.375),
    ],
    jobs.risk_gradient_late_bands: [
        ("10-25% late", 3, 0.0, -100.0, True),
        ("No late payments", 1, 20.0, None, None),
        ("Over 25% late", 4, 100.0, 100.0, False),
        ("Up to 10% late", 2, 100.0, 80.0, False),
    ],
    # Highest prior credits: two bands with one credit each, so the first by name.
    jobs.measure_spread: [
        ("avg_external_debt", -25.0, "10-25% late", 80.0, "No late payments", None),
        ("avg_prior_credits", 0.0, "Over 25% late", 1.0, "10-25% late", None),
    ],
    # Two segments without a default: the larger one is named.
    jobs.extreme_default_segments: [
        ("highest", "Very High (350k+)", "Higher education", 3, 66.67),
        ("lowest", "Low (<100k)", "Higher education", 2, 0.0),
    ],
    jobs.extreme_leverage_segments: [
        ("highest", "Cash loans", "Mid (100-200k)", 2, D("2.92"), 50.0),
        ("lowest", "Cash loans", "Very High (350k+)", 3, D("1.25"), 66.67),
    ],
    jobs.product_risk_matrix: [
        ("High (200-350k)", 0, None, 1, 0.0),
        ("Low (<100k)", 1, 0.0, 1, 0.0),
        ("Mid (100-200k)", 2, 50.0, 0, None),
        ("Very High (350k+)", 3, 66.67, 0, None),
    ],
    # 6,750,000 of 7,100,000 are cash loans.
    jobs.exposure_concentration: [("Cash loans", 6, D(6750000), 95.07, 50.0), ("Revolving loans", 2, D(350000), 4.93, 0.0)],
    # Applicant 4 has only an unpaid record; 6, 7 and 8 have none.
    jobs.thin_file_split: [("No paid payment record", 4, 1, 25.0), ("Paid, never late", 1, 0, 0.0)],
    jobs.manual_review_queue: [(5, 1.0, 0, D(0))],
    jobs.source_profile: [(8, 3, 0.375, 1, 0.125, 1, 1, 1)],
    jobs.reconcile_layers: [
        ("application_train", 8, 3, 0.375, True),
        ("credit_history_risk", 8, 3, 0.375, True),
        ("default_by_segment", 8, 3, 0.375, True),
        ("fct_applications", 8, 3, 0.375, True),
        ("portfolio_exposure", 8, None, None, True),
        ("stg_applications", 8, 3, 0.375, True),
    ],
    # Debts of 400 and -25, and none for the others. Incomes of 0 and null have no ratio.
    jobs.bureau_debt_to_income: [
        ("High (200-350k)", 1, D(0), D(0), 0, 0.0),
        ("Low (<100k)", 2, D(200), D(0), 0, 0.0),
        ("Mid (100-200k)", 2, D(-13), D(0), 1, 50.0),
        ("Very High (350k+)", 3, D(0), D(0), 2, 66.67),
    ],
}


@pytest.mark.parametrize("job", list(EXPECTED), ids=lambda job: job.__name__)
def test_analysis(spark, golden, job):
    found = sorted((tuple(row) for row in job(spark, golden).collect()), key=lambda row: str(row[0]))
    assert len(found) == len(EXPECTED[job])
    for row, expected in zip(found, EXPECTED[job], strict=True):
        assert row == tuple(pytest.approx(x, abs=1e-9) if isinstance(x, float) else x for x in expected)


def test_each_kind_of_data_test_finds_one_planted_violation(spark, golden):
    relations = CreditModel.from_dir(spark, golden).relations()
    assert quality.run_data_tests(relations).where("not passed").isEmpty()
    # Made-up violations, one for each kind of test.
    again = lambda name, where: relations[name].unionByName(relations[name].where(where))
    changed = lambda name, column, sql: relations[name].selectExpr(*(f"{sql} AS {c}" if c == column else c for c in relations[name].columns))
    planted = {
        "unique": ("dim_applicants", again("dim_applicants", "application_id = 8"), "application_id"),
        "not_null": ("stg_installments", changed("stg_installments", "application_id", "nullif(application_id, 99)"), "application_id"),
        "accepted_values": ("stg_bureau", changed("stg_bureau", "credit_status", "replace(credit_status, 'Sold', 'sold')"), "credit_status"),
        "relationship": ("fct_bureau_credits", changed("fct_bureau_credits", "application_id", "if(application_id = 3, 77, application_id)"), "application_id"),
        "range_min_0": ("fct_applications", changed("fct_applications", "credit_to_income_ratio", "if(application_id = 1, -credit_to_income_ratio, credit_to_income_ratio)"), "credit_to_income_ratio"),
        "unique_combination": ("default_by_segment", again("default_by_segment", "applications = 3"), "income_band, education"),
    }
    assert set(planted) == {test.kind for test in quality.DATA_TESTS}
    report = quality.run_data_tests({**relations, **{name: df for name, df, _ in planted.values()}})
    failed = {(r.test, r.relation, r["columns"], r.failures) for r in report.where("not passed").collect()}
    assert failed == {(kind, name, columns, 1) for kind, (name, _, columns) in planted.items()}


def test_scoped_checks_only_count_rows_that_match(spark):
    rows = spark.createDataFrame([(1, -1.0), (2, -2.0), (3, 4.0)], "n int, x double")
    assert [r.n for r in quality.check_range(quality.scoped(rows, "n > 1"), "x", 0).collect()] == [2]
