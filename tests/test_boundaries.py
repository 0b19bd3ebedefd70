"""Cases at which data could be lost or moved without notice."""

import pytest
from pyspark.sql import functions as F

from lendscope.functions.casts import strict_int
from lendscope.operators import approx, history, insights, scoring, staging
from lendscope.sources import csv_files
from lendscope.sources.versions import VersionLog
from lendscope.streaming import rollups


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("value", ["100001.5", "abc"])
def test_an_id_that_is_no_whole_number_is_refused(spark, ansi, value):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        good, bad = (spark.createDataFrame(rows, "id string") for rows in ([("7.0",), (None,)], [(value,)]))
        read = strict_int(F.col("id"), good.schema["id"].dataType).alias("id")
        assert [r.id for r in good.select(read).collect()] == [7, None]
        with pytest.raises(Exception, match="not a whole number"):
            bad.select(read).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_stream_reads_a_table_of_several_files(spark, data_root, scratch_dir):
    payments = spark.read.parquet(f"{data_root}/sf0.001/installments_payments.parquet")
    payments.repartition(3).write.parquet(f"{scratch_dir}/installments_payments.parquet")
    stream = rollups.raw_stream(spark, scratch_dir, "installments_payments", max_files_per_trigger=1)
    rollups.start_installment_rollup(stream, f"{scratch_dir}/table", f"{scratch_dir}/progress").awaitTermination()
    found = rollups.finish_installment_rollup(rollups.read_rollup(spark, f"{scratch_dir}/table"))
    wanted = history.installment_rollup(staging.stg_installments(payments)).select(found.columns)
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()


def test_a_failed_read_is_not_taken_for_a_missing_table(spark, scratch_dir):
    assert VersionLog(spark, f"{scratch_dir}/none").parts() == {}
    with pytest.raises(Exception, match="unknown-store"):
        VersionLog(spark, "unknown-store://table").parts()


def test_late_day_quantiles_come_from_counts(spark):
    payments = spark.createDataFrame([(1, d) for d in range(1, 101)] + [(2, 5)] + [(1, -3)] * 50, "application_id long, days_late long")
    applications = spark.createDataFrame([(1, "Cash loans"), (2, "Revolving loans")], "application_id long, contract_type string")
    found = [tuple(r) for r in approx.approx_days_late_quantiles(payments, applications).collect()]
    assert found == [("Cash loans", 100, 50, 90, 99), ("Revolving loans", 1, 5, 5, 5)]


def test_payments_are_counted_before_they_meet_applicants(spark):
    payments = spark.createDataFrame([(1, 0), (1, 0), (1, 40), (3, 1)], "application_id long, days_late long")
    keys = spark.createDataFrame([(1,), (2,)], "application_id long")
    buckets = insights.applicant_buckets(payments, keys)
    plan = buckets._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
    assert sorted(r.records for r in buckets.collect()) == [1, 2]


def test_loans_that_start_on_one_day_are_divided_by_id(spark):
    # Loans 11 to 15 of applicant 1 start together, so 11 and 12 are the earlier ones; applicant 2 has one loan.
    payments = [(1, loan, -100, late) for loan, late in ((13, 0), (11, 5), (15, 95), (12, 40), (14, 2))]
    payments += [(1, 15, -70, 10), (1, 12, -70, None), (2, 20, -10, 3), (3, 30, -5, 50), (3, 31, -9, 0)]
    stg = spark.createDataFrame(payments, "application_id long, prev_loan_id long, days_due int, days_late int")
    halves = {tuple(r) for r in insights.loan_halves(stg).collect()}
    assert halves == {(1, 40, 95), (3, 0, 50)}
    report = {r[0]: tuple(r[1:]) for r in insights.delinquency_roll_rates(stg, stg.select("application_id").distinct()).collect()}
    assert report == {"31-60 DPD": (1, 0, 0, 1, 100.0), "On time / Early": (1, 0, 0, 1, 100.0), "All": (2, 0, 0, 2, 100.0)}


def test_equal_parts_differ_by_at_most_one_row(spark, scratch_dir):
    for count, sizes in ((23, [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]), (4, [1, 1, 1, 1])):
        df = spark.createDataFrame([(i, (i * 7 % 11) / 10) for i in range(count)], "id long, p double").repartition(3)
        rows = scoring.equal_parts(df, ["p", "id"], 10, f"{scratch_dir}/parts-{count}").collect()
        ordered = sorted(rows, key=lambda r: (r.p, r.id))
        assert [r.part for r in ordered] == [k + 1 for k, n in enumerate(sizes) for _ in range(n)]


def test_blank_lines_count_as_lines(spark, scratch_dir):
    path = f"{scratch_dir}/blank.csv"
    with open(path, "w") as out:
        out.write('a,b\n1,"x, y"\n\n2,\n3\n\nz,1\n4,"say ""hi"""\n')
    parsed = csv_files.read_csv_permissive(spark, path, "a bigint, b string", f"{scratch_dir}/blank-parsed")
    assert tuple(csv_files.bad_record_counts(parsed).first()) == (7, 4)
    assert sorted(tuple(r)[1:] for r in csv_files.bad_lines(parsed, "t").collect()) == [(3, ""), (5, "3"), (6, ""), (7, "z,1")]
    assert sorted(tuple(r) for r in csv_files.good_rows(parsed, ["a", "b"]).collect()) == [(1, "x, y"), (2, None), (4, 'say "hi"')]
