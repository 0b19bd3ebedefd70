"""Physical plans: no Python UDFs in the hot path, and scans read only needed columns."""

from lendscope.plans import jobs
from lendscope.plans.model import CreditModel


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_and_prunes_columns(spark, data_root):
    df = CreditModel.from_dir(spark, f"{data_root}/sf0.01").credit_history_risk
    text = plan(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # The flagship needs only the late share from payments: the scan reads ids and days, no amounts.
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "DAYS_ENTRY_PAYMENT" in line]
    assert scans
    for line in scans:
        assert "AMT_" not in line and "NUM_INSTALMENT_NUMBER" not in line


def test_marts_need_no_self_join(spark, data_root):
    text = plan(CreditModel.from_dir(spark, f"{data_root}/sf0.01").default_by_segment)
    assert "Join" not in text


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/sf0.01"
    before = sorted(tuple(r) for r in jobs.default_by_segment(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in jobs.default_by_segment(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_payments_are_scanned_once(spark, data_root):
    for job in (jobs.measure_spread, jobs.source_profile, jobs.approval_cutoffs, jobs.delinquency_migration, jobs.installment_settlement):
        scans = [line for line in plan(job(spark, f"{data_root}/sf0.01")).splitlines() if "FileScan" in line and "installments_payments" in line]
        assert len(scans) == 1, job.__name__
