"""CSV records with line breaks, rows set aside by the declared tests, and held-out applications; expected values worked out by hand."""

import math
import os

import pytest
from fixtures import APPLICATIONS, BUREAU, PAYMENTS, raw_applications, raw_bureau, raw_payments, write_raw

from lendscope.plans import build, jobs, quarantine
from lendscope.sources import csv_files

SCHEMA = "id bigint, note string, amount double"


def load(spark, folder, text, schema=SCHEMA):
    os.makedirs(f"{folder}/in")
    with open(f"{folder}/in/part.csv", "w", newline="") as out:
        out.write(text)
    return csv_files.read_csv_permissive(spark, f"{folder}/in", schema, f"{folder}/staged")


def test_texts_with_line_breaks_stay_whole(spark, scratch_dir):
    # Made-up notes with line breaks, quotes, commas, blank lines and white space.
    text = 'id,note,amount\n1,"two\nlines",1.5\n2,plain,\n3,"a ""b"",\n\n  c ",2\n4,,3\n5,"",4\nbad,line\n6,"x",5\n7,"""\n""",6\n'
    rows = load(spark, scratch_dir, text).orderBy(csv_files.LINE).collect()
    assert [tuple(r) for r in rows] == [
        (1, "two\nlines", 1.5, None, 2, 2),
        (2, "plain", None, None, 4, 1),
        (3, 'a "b",\n\n  c ', 2.0, None, 5, 3),
        (4, None, 3.0, None, 8, 1),
        (5, "", 4.0, None, 9, 1),
        (None, "line", None, "bad,line", 10, 1),
        (6, "x", 5.0, None, 11, 1),
        (7, '"\n"', 6.0, None, 12, 2),
    ]


def test_quotes_that_do_not_pair_up_cost_one_line(spark, scratch_dir):
    rows = load(spark, scratch_dir, 'id,note,amount\n1,a,1\n2,"open,2\n3,c,3\n').orderBy(csv_files.LINE).collect()
    assert [r[csv_files.LINES] for r in rows] == [1, 1, 1]
    assert [r.id for r in rows if r[csv_files.CORRUPT] is None] == [1, 3]


def test_records_across_splits(spark, scratch_dir):
    notes = ["x" * (i % 50) + ("\n" * (i % 4) if i % 3 else "") + f'"{i}"' for i in range(400)]
    quoted = lambda note: '"' + note.replace('"', '""') + '"'
    text = "id,note,amount\n" + "".join(f"{i},{quoted(note)},1\n" for i, note in enumerate(notes))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = load(spark, scratch_dir, text).orderBy(csv_files.LINE).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.id, r.note) for r in rows] == list(enumerate(notes))
    assert rows[0][csv_files.LINE] == 2
    assert all(a[csv_files.LINE] + a[csv_files.LINES] == b[csv_files.LINE] for a, b in zip(rows, rows[1:]))


def test_failing_rows_are_set_aside_and_the_rest_passes(spark, scratch_dir):
    applications = [*APPLICATIONS, (20, 2, *APPLICATIONS[0][2:]), (21, 0, "Cash loans", "f", *APPLICATIONS[0][4:]), (22, 3, "Cash loans", "X", "Y", 100.0, -5.0, *APPLICATIONS[0][7:])]
    bureau = [*BUREAU, BUREAU[0], BUREAU[0], (30, None, "Active", 0, 1.0, 1.0, 0.0), (31, None, "active", 0, 1.0, 1.0, 0.0), (31, None, "active", 0, 1.0, 1.0, 0.0), (32, 1, None, 0, 1.0, 1.0, 0.0)]
    raw = write_raw(spark, f"{scratch_dir}/raw", raw_applications(spark, applications), raw_bureau(spark, bureau))
    failures, tests = quarantine.build_with_quarantine(spark, raw, f"{scratch_dir}/out", "t_checked", "t_aside")
    assert sorted(tuple(r) for r in failures.collect()) == [
        ("application_train", 20, "is_default", 1),
        ("application_train", 21, "gender", 1),
        ("application_train", 22, "credit_to_income_ratio", 1),
        ("application_train", 22, "gender", 1),
        ("application_train", 22, "is_default", 1),
        ("bureau", 11, "bureau_credit_id", 2),
        ("bureau", 30, "application_id", 1),
        ("bureau", 31, "application_id", 2),
        ("bureau", 31, "bureau_credit_id", 1),
        ("bureau", 31, "credit_status", 2),
    ]
    assert tests.count() == 35 and tests.where("not passed").isEmpty()
    assert spark.table("t_checked.fct_applications").count() == len(APPLICATIONS)
    assert sorted((r.SK_ID_BUREAU, r.copies) for r in spark.table("t_aside.bureau").collect()) == [(11, 2), (30, 1), (31, 2)]
    assert {r.SK_ID_CURR for r in spark.table("t_aside.application_train").collect()} == {20, 21, 22}


@pytest.fixture(scope="module")
def portfolio(spark, tmp_path_factory):
    """The small labelled portfolio with three held-out applications: one never late, one often late, one unknown to all."""
    folder = str(tmp_path_factory.mktemp("portfolio"))
    write_raw(spark, folder, raw_applications(spark), raw_bureau(spark), raw_payments(spark, [*PAYMENTS, (98, 1, -190.0, 90.0), (98, 1, None, None)]))
    held_out = [(k, *APPLICATIONS[0][1:]) for k in (97, 98, 99)]
    raw_applications(spark, held_out).drop("TARGET").write.mode("overwrite").parquet(f"{folder}/application_test.parquet")
    return folder


def test_screening_uses_rates_of_labelled_bands(spark, portfolio):
    rates = {r.late_payment_band: r.defaults / r.applicants for r in jobs.credit_history_risk(spark, portfolio).collect()}
    found = {r.application_id: r for r in jobs.screen_new_applications(spark, portfolio).collect()}
    assert set(found) == {97, 98, 99}
    assert (found[97].late_payment_band, found[97].has_paid_history, found[97].manual_review) == ("No late payments", False, False)
    assert (found[98].late_payment_band, found[98].has_paid_history, found[98].manual_review) == ("Over 25% late", True, True)
    for row in found.values():
        rate = rates.get(row.late_payment_band)
        assert row.expected_default_rate == rate
        assert row.expected_default_amount == (None if rate is None else pytest.approx(200000 * rate))


def test_features_have_one_definition_for_both_populations(spark, portfolio):
    found = {(r.application_id, r.is_labelled): r for r in jobs.model_feature_table(spark, portfolio).collect()}
    assert len(found) == len(APPLICATIONS) + 3
    late = found[98, False]
    assert (late.is_default, late.prior_credit_count, late.has_paid_history, late.late_payment_rate) == (None, 0, True, 1.0)
    assert (late.prior_loans, late.max_days_late, late.last_late_due) == (2, 10, -200)
    none = found[97, False]
    assert (none.prior_loans, none.max_days_late, none.last_late_due, none.has_paid_history) == (0, None, None, False)
    first = found[1, True]
    assert (first.prior_credit_count, first.active_credit_count, float(first.external_debt), first.last_late_due) == (2, 1, 400.0, None)


def test_stability_index_by_hand(spark, portfolio):
    found = {(r.attribute, r.value): r for r in jobs.population_stability(spark, portfolio).collect()}
    cash, revolving = found["contract_type", "Cash loans"], found["contract_type", "Revolving loans"]
    assert (cash.labelled, cash.held_out, revolving.labelled, revolving.held_out) == (6, 3, 2, 0)
    expected = (1 - 0.75) * math.log(1 / 0.75) + (0.0001 - 0.25) * math.log(0.0001 / 0.25)
    assert cash.attribute_psi == revolving.attribute_psi == pytest.approx(expected)
    assert found["region_rating", "2"].attribute_psi == 0
    assert (revolving.held_out_share, revolving.labelled_share) == (0, 0.25)
