"""Each check passes on clean rows and reports exactly the injected violation."""

from fixtures import APPLICATIONS, BUREAU, raw_applications, raw_bureau, write_raw

from lendscope.plans import jobs


def failing(df):
    return [tuple(r) for r in df.collect()]


def test_clean_fixture_passes(spark, tmp_path):
    folder = write_raw(spark, str(tmp_path))
    assert failing(jobs.duplicate_key_check(spark, folder)) == []
    assert failing(jobs.accepted_values_check(spark, folder)) == []
    assert failing(jobs.credit_to_income_range_check(spark, folder)) == []
    assert all(r.passed for r in jobs.mart_grain_check(spark, folder).collect())
    tests = jobs.run_data_tests(spark, folder).collect()
    assert len(tests) == 35
    assert {(r.relation, r.test) for r in tests if not r.passed} == set()


def test_repeated_application_is_reported(spark, tmp_path):
    apps = raw_applications(spark, APPLICATIONS + [APPLICATIONS[0], APPLICATIONS[0]])
    folder = write_raw(spark, str(tmp_path), applications=apps)
    found = failing(jobs.duplicate_key_check(spark, folder).where("relation = 'application_train'"))
    assert found == [("application_train", "SK_ID_CURR", 1, 3)]


def test_bad_domains_are_reported_and_null_passes(spark, tmp_path):
    apps = [list(a) for a in APPLICATIONS]
    apps[1][1] = 2
    apps[0][3] = "xna"
    bureau = [list(b) for b in BUREAU]
    bureau[0][2] = "active"
    folder = write_raw(
        spark, str(tmp_path), applications=raw_applications(spark, [tuple(a) for a in apps]),
        bureau=raw_bureau(spark, [tuple(b) for b in bureau]),
    )
    found = set(failing(jobs.accepted_values_check(spark, folder)))
    assert found == {
        ("stg_applications", "is_default", "2", 1),
        ("fct_applications", "is_default", "2", 1),
        ("stg_applications", "gender", "xna", 1),
        ("stg_bureau", "credit_status", "active", 1),
    }


def test_null_bureau_applicant_and_negative_credit(spark, tmp_path):
    bureau = [list(b) for b in BUREAU]
    bureau[4][1] = None
    apps = [list(a) for a in APPLICATIONS]
    apps[1][6] = -100000.0
    folder = write_raw(
        spark, str(tmp_path), applications=raw_applications(spark, [tuple(a) for a in apps]),
        bureau=raw_bureau(spark, [tuple(b) for b in bureau]),
    )
    nulls = {(r.relation, r.column_name): r.null_rows for r in jobs.null_key_check(spark, folder).collect()}
    assert nulls[("stg_bureau", "application_id")] == 1
    assert sum(nulls.values()) == 1
    negative = failing(jobs.credit_to_income_range_check(spark, folder))
    assert [r[0] for r in negative] == [2]


def test_orphans_are_counted_from_raw_children(spark, tmp_path):
    folder = write_raw(spark, str(tmp_path))
    orphans = {r.relation: r.orphan_rows for r in jobs.orphan_reference_check(spark, folder).collect()}
    assert orphans == {"bureau": 1, "installments_payments": 1, "fct_applications": 0,
                       "fct_bureau_credits": 0, "fct_installments": 0}
    ids = failing(jobs.orphan_applicant_ids(spark, folder))
    assert ids == [(99, 1, 1, True)]
