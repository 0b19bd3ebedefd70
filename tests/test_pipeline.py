"""Build, export, CSV load and streaming round trips on the smallest sample."""

import glob
import os

import pytest
from compare import assert_same_rows

from lendscope.plans import build, jobs
from lendscope.sources import csv_files
from lendscope.sources.versions import VersionLog
from lendscope.streaming import rollups


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.001"


def test_build_twice_gives_same_rows(spark, sample, scratch_dir):
    first, tests = build.build_marts(spark, sample, scratch_dir, namespace="t_build")
    second, _ = build.build_marts(spark, sample, scratch_dir, namespace="t_build")
    assert sorted(first.collect()) == sorted(second.collect())
    counts = {r.relation: r.rows for r in first.collect()}
    assert counts["fct_applications"] == jobs.fct_applications(spark, sample).count()
    assert len(counts) == 12
    assert tests.count() == 35
    published = spark.table("t_build.credit_history_risk")
    assert_same_rows([tuple(r) for r in published.collect()], [tuple(r) for r in jobs.credit_history_risk(spark, sample).collect()])


def test_export_round_trip_and_replacement(spark, sample, scratch_dir):
    mart = jobs.default_by_segment(spark, sample)
    rows = [tuple(r) for r in mart.collect()]
    for limit in (5, 3):
        report = build.export_marts_csv(spark, {"default_by_segment": mart}, scratch_dir, max_rows=limit, namespace="t_export").collect()
        assert [tuple(r) for r in report] == [("default_by_segment", len(rows), limit)]
        exported = spark.table("t_export.default_by_segment")
        assert [tuple(r) for r in exported.collect()] == rows[:limit]
        assert len(exported.inputFiles()) == 1
    back = csv_files.read_csv(spark, exported.inputFiles()[0])
    assert back.columns == mart.columns
    assert dict(back.dtypes)["default_rate_pct"] == "double" and dict(back.dtypes)["income_band"] == "string"
    assert [tuple(r) for r in back.collect()] == rows[:3]


def _write_csv(spark, df, folder, extra):
    df.coalesce(1).write.mode("overwrite").options(**csv_files.CSV_OPTIONS).csv(folder)
    part = glob.glob(os.path.join(folder, "part-*.csv"))[0]
    path = folder + ".csv"
    with open(part) as src, open(path, "w") as out:
        out.write(src.read() + "".join(line + "\n" for line in extra))
    return path


def test_csv_load_limits_bad_records(spark, sample, scratch_dir):
    bureau = spark.read.parquet(f"{sample}/bureau.parquet")
    # Malformed lines made up for the test: too few fields.
    ok = _write_csv(spark, bureau, f"{scratch_dir}/ok", ["1,2"] * 3)
    report = build.load_raw_tables(spark, {"bureau": ok}, f"{scratch_dir}/raw", namespace="t_raw", max_bad_records=3)
    assert [tuple(r) for r in report.collect()] == [("bureau", bureau.count() + 3, 3, bureau.count(), True)]
    loaded = spark.table("t_raw.bureau")
    assert loaded.exceptAll(bureau).count() == 0 and bureau.exceptAll(loaded).count() == 0
    too_many = _write_csv(spark, bureau.limit(5), f"{scratch_dir}/bad", ["1,2"] * 4)
    report = build.load_raw_tables(spark, {"bureau": too_many}, f"{scratch_dir}/raw", namespace="t_raw", max_bad_records=3)
    assert [tuple(r) for r in report.collect()] == [("bureau", 9, 4, 0, False)]
    assert spark.table("t_raw.bureau").count() == bureau.count()


def test_quarantine_reports_line_numbers(spark, sample, scratch_dir):
    bureau = spark.read.parquet(f"{sample}/bureau.parquet")
    path = _write_csv(spark, bureau, f"{scratch_dir}/q", ["1,2,3", "x" + ",1" * 10])
    bad = csv_files.quarantine_bad_records(spark, path, csv_files.RAW_SCHEMAS["bureau"], "bureau", f"{scratch_dir}/qq")
    n = bureau.count()
    assert sorted(tuple(r) for r in bad.collect()) == [("bureau", n + 2, "1,2,3"), ("bureau", n + 3, "x" + ",1" * 10)]


def test_streaming_rollups_equal_batch(spark, sample, scratch_dir):
    payments = rollups.raw_stream(spark, sample, "installments_payments")
    rollups.start_installment_rollup(payments, f"{scratch_dir}/t", f"{scratch_dir}/c").awaitTermination()
    streamed = rollups.finish_installment_rollup(rollups.read_rollup(spark, f"{scratch_dir}/t"))
    batch = jobs.installment_rollup(spark, sample)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # A restart with nothing new leaves the table as it was.
    payments = rollups.raw_stream(spark, sample, "installments_payments")
    rollups.start_installment_rollup(payments, f"{scratch_dir}/t", f"{scratch_dir}/c").awaitTermination()
    again = rollups.finish_installment_rollup(rollups.read_rollup(spark, f"{scratch_dir}/t"))
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def test_upsert_batches_equal_batch_and_repeat_counts_once(spark, sample, scratch_dir):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{sample}/installments_payments.parquet")
    part = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(3))
    for i in range(3):
        assert rollups.merge_payment_batch(spark, scratch_dir, raw.where(part == i), f"b{i}")
    assert not rollups.merge_payment_batch(spark, scratch_dir, raw.where(part == 2), "b2")
    stored = rollups.stored_installment_rollup(spark, scratch_dir)
    batch = jobs.installment_rollup(spark, sample)
    assert stored.exceptAll(batch).count() == 0 and batch.exceptAll(stored).count() == 0


@pytest.mark.parametrize("stop_at", ["write", "commit"])
def test_batch_that_stops_leaves_the_rollup_as_it_was(spark, sample, scratch_dir, monkeypatch, stop_at):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{sample}/installments_payments.parquet")
    part = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(3))
    rollups.merge_payment_batch(spark, scratch_dir, raw.where(part == 0), "b0")
    before = sorted(rollups.stored_installment_rollup(spark, scratch_dir).collect())
    done = getattr(VersionLog, stop_at)

    def stop(self, *args):
        if stop_at == "write":
            done(self, *args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(VersionLog, stop_at, stop)
        with pytest.raises(KeyboardInterrupt):
            rollups.merge_payment_batch(spark, scratch_dir, raw.where(part == 1), "b1")
    assert sorted(rollups.stored_installment_rollup(spark, scratch_dir).collect()) == before
    for i in (2, 1):
        assert rollups.merge_payment_batch(spark, scratch_dir, raw.where(part == i), f"b{i}")
    stored = rollups.stored_installment_rollup(spark, scratch_dir)
    batch = jobs.installment_rollup(spark, sample)
    assert stored.exceptAll(batch).count() == 0 and batch.exceptAll(stored).count() == 0


def test_many_batches_are_merged_into_one_part(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(rollups, "MERGE_PARTS", 3)
    rows = [[(1, 10), (2, 20)], [(2, 21), (None, 5)], [(3, 30)], [(1, 11), (None, 6)]]
    for batch in rows:
        rollups.upsert_by_key(spark.createDataFrame(batch, "application_id long, n long"), scratch_dir, "application_id")
    found = {tuple(r) for r in rollups.read_rollup(spark, scratch_dir).collect()}
    assert found == {(1, 11), (2, 21), (3, 30), (None, 6)}
    assert len(VersionLog(spark, scratch_dir).parts()["rows"]) == 2


def test_published_table_is_replaced_in_one_step(spark, scratch_dir, monkeypatch):
    first = spark.createDataFrame([(1, "a")], "n long, t string")
    build.publish_table(first, "t_swap", "one", f"{scratch_dir}/one")
    seen = []
    run = type(spark).sql

    def watch(self, query, *args, **kwargs):
        seen.append([tuple(r) for r in run(self, "SELECT * FROM t_swap.one").collect()])
        return run(self, query, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", watch)
        build.publish_table(spark.createDataFrame([(2, "b"), (3, None)], "n long, t string"), "t_swap", "one", f"{scratch_dir}/one")
    assert all(rows == [(1, "a")] for rows in seen)
    assert sorted(r.n for r in spark.table("t_swap.one").collect()) == [2, 3]
    build.publish_table(spark.createDataFrame([(4.5,)], "x double"), "t_swap", "one", f"{scratch_dir}/one")
    assert [tuple(r) for r in spark.table("t_swap.one").collect()] == [(4.5,)]
