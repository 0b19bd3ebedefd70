"""Hand-made boundary rows with expected results worked out by hand."""

from decimal import Decimal as D

import pytest
from fixtures import write_raw

from lendscope.plans import jobs


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_raw(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimension_and_fact(spark, golden):
    dim = {r.application_id: r for r in jobs.dim_applicants(spark, golden).collect()}
    fct = {r.application_id: r for r in jobs.fct_applications(spark, golden).collect()}
    expected = {
        1: ("M", True, 24, "Under 25", 0, "Low (<100k)", D("2.000"), D("0.1000")),
        2: ("F", False, 25, "25-34", 1, "Mid (100-200k)", D("2.500"), D("0.1235")),
        3: ("Unknown", True, 35, "35-44", None, "Mid (100-200k)", D("3.333"), None),
        4: ("F", True, 45, "45-54", 4, "High (200-350k)", D("1.500"), D("0.0750")),
        5: ("M", False, 55, "55-64", -1, "Very High (350k+)", D("2.000"), D("0.1000")),
        6: ("F", None, 65, "65+", 0, "Low (<100k)", None, None),
        7: (None, False, None, "65+", None, "Very High (350k+)", None, None),
        8: ("M", False, 40, "35-44", 10, "Very High (350k+)", D("0.500"), D("0.1234")),
    }
    for key, (gender, car, age, age_band, emp, income_band, cti, ati) in expected.items():
        d, f = dim[key], fct[key]
        assert (d.gender, d.owns_car, d.age_years, d.age_band, d.employment_years, d.income_band) == (
            gender, car, age, age_band, emp, income_band)
        assert (f.credit_to_income_ratio, f.annuity_to_income_ratio) == (cti, ati), key


def test_bureau_rollup(spark, golden):
    got = {r[0]: r[1:] for r in rows(jobs.bureau_rollup(spark, golden))}
    assert got == {
        1: (2, 1, 0, D(3000), D(400), D(0), 5),
        2: (1, 0, 1, None, D(0), D(50), 120),
        3: (1, 0, 0, D(500), D(-25), D(0), 0),
        99: (1, 1, 0, D(900), D(900), D(0), 0),
    }


def test_installment_rollup(spark, golden):
    got = {r[0]: r[1:] for r in rows(jobs.installment_rollup(spark, golden))}
    assert got == {
        1: (2, 0, 0.0, None, D(0)),
        2: (10, 1, 0.1, 30.0, D(40)),
        3: (4, 1, 0.25, 31.0, D(0)),
        5: (4, 4, 1.0, 75.5, D("0.5")),
        99: (1, 1, 1.0, 1.0, D(0)),
    }


def test_marts(spark, golden):
    assert rows(jobs.default_by_segment(spark, golden)) == [
        ("Very High (350k+)", "Higher education", 3, 2, 66.67),
        ("Mid (100-200k)", "Lower secondary", 2, 1, 50.0),
        ("High (200-350k)", "Higher education", 1, 0, 0.0),
        ("Low (<100k)", "Higher education", 2, 0, 0.0),
    ]
    assert rows(jobs.portfolio_exposure(spark, golden)) == [
        ("Cash loans", "Very High (350k+)", 3, D(5800000), D(1933333), D("1.25"), 66.67),
        ("Cash loans", "Mid (100-200k)", 2, D(750000), D(375000), D("2.92"), 50.0),
        ("Revolving loans", "High (200-350k)", 1, D(300000), D(300000), D("1.50"), 0.0),
        ("Cash loans", "Low (<100k)", 1, D(200000), D(200000), D("2.00"), 0.0),
        ("Revolving loans", "Low (<100k)", 1, D(50000), D(50000), None, 0.0),
    ]
    assert rows(jobs.credit_history_risk(spark, golden)) == [
        ("Over 25% late", 1, 0.0, D(0), 1, 100.0),
        ("Up to 10% late", 1, 1.0, D(0), 1, 100.0),
        ("No late payments", 5, 0.4, D(80), 1, 20.0),
        ("10-25% late", 1, 1.0, D(-25), 0, 0.0),
    ]
    assert rows(jobs.portfolio_kpis(spark, golden)) == [(8, 3, 0.375, D(7100000), D("1.972"))]


def test_facts_scope_and_keep_copies(spark, golden):
    assert jobs.fct_bureau_credits(spark, golden).count() == 4
    fct = jobs.fct_installments(spark, golden)
    assert fct.count() == 22
    buckets = {r.delinquency_bucket for r in fct.where("application_id = 5").collect()}
    assert buckets == {"31-60 DPD", "61-90 DPD", "90+ DPD"}
    unpaid = fct.where("days_late IS NULL").collect()
    assert all(r.is_late is None and r.delinquency_bucket == "No payment recorded" for r in unpaid)
    keys = fct.groupBy("installment_key").count().where("count > 1").collect()
    assert sorted(r["count"] for r in keys) == [3, 9]


def test_empty_applications_give_one_kpi_row(spark, tmp_path):
    from fixtures import raw_applications

    folder = write_raw(spark, str(tmp_path), applications=raw_applications(spark).limit(0))
    assert rows(jobs.portfolio_kpis(spark, folder)) == [(0, None, None, None, None)]
