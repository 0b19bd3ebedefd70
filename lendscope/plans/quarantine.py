"""Building the model from raw rows that pass the declared data tests.

Rows that break a test are set aside first, with all their raw columns and the names of the
columns that fail. The build then runs over the rest, so its data tests pass and reports don't
mix in rows that nobody has looked at.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.operators import core, quality, staging
from lendscope.plans.build import build_marts, publish_table
from lendscope.sources.raw import APPLICATIONS, BUREAU, RawTables



def _outside(value: Column, accepted: list) -> Column:
    return F.coalesce(~value.isin(*accepted), F.lit(False))


def _failures(**checks: Column) -> Column:
    """Names of the columns whose check is true."""
    return F.array_compact(F.array(*(F.when(failed, F.lit(name)) for name, failed in checks.items())))


def judged_applications(raw: DataFrame) -> DataFrame:
    """Each raw application as ``record``, with the columns in which it fails."""
    staged = core.applicant_view(staging.stg_applications(raw, carry=[F.struct(*raw.columns).alias("record")]))
    failed = _failures(
        is_default=F.coalesce(~F.col("is_default").isin(*quality.OUTCOME_VALUES), F.lit(True)),
        gender=_outside(F.col("gender"), quality.GENDER_VALUES),
        credit_to_income_ratio=F.coalesce(F.col("credit_to_income_ratio") < 0, F.lit(False)),
    )
    one = F.lit(1).cast("long")
    return staged.select("record", F.col("record.SK_ID_CURR").cast("long").alias("record_id"), failed.alias("failed"), one.alias("copies"), one.alias("wanted"))


def judged_credits(raw: DataFrame) -> DataFrame:
    """Each different raw credit as ``record``, with its copies, how many of them are ``wanted``, and the columns in which all fail.

    Of the rows that share an id, one is wanted. Copies are counted where they lie, so a credit
    that was loaded very often is a single row from then on.
    """
    same_id = Window.partitionBy("record_id").orderBy("record")
    failed = _failures(application_id=F.col("SK_ID_CURR").isNull(), credit_status=_outside(F.col("CREDIT_ACTIVE"), quality.CREDIT_STATUS_VALUES))
    counted = raw.groupBy(*raw.columns).agg(F.count("*").alias("_copies"))
    judged = counted.select(F.struct(*raw.columns).alias("record"), F.col("SK_ID_BUREAU").cast("long").alias("record_id"), failed.alias("failed"), F.col("_copies").alias("copies"))
    return judged.withColumn("wanted", (F.row_number().over(same_id) == 1).cast("long"))


def kept_rows(judged: DataFrame) -> DataFrame:
    """The raw rows that the build gets."""
    return judged.where((F.size("failed") == 0) & (F.col("wanted") > 0)).select("record.*")


def rows_set_aside(judged: DataFrame, id_column: str) -> DataFrame:
    """The other raw rows, with ``failed_columns`` and ``copies``: how many equal rows were set aside."""
    repeated = F.col("copies") > F.col("wanted")
    failed = F.concat("failed", F.when(repeated, F.array(F.lit(id_column))).otherwise(F.array().cast("array<string>")))
    aside = F.when(F.size("failed") > 0, F.col("copies")).otherwise(F.col("copies") - F.col("wanted"))
    return judged.select("record.*", failed.alias("failed_columns"), aside.alias("copies")).where("copies > 0")


def failure_report(judged: DataFrame, table_name: str, id_column: str) -> DataFrame:
    """Rows set aside per record id and failing column; a row that fails in several columns counts under each."""
    each = F.transform("failed", lambda name: F.struct(name.alias("failed_column"), F.col("copies").alias("records")))
    repeated = F.array(F.struct(F.lit(id_column).alias("failed_column"), (F.col("copies") - F.col("wanted")).alias("records")))
    found = judged.select("record_id", F.inline(F.concat(each, repeated))).where("records > 0")
    return found.groupBy(F.lit(table_name).alias("table_name"), "record_id", "failed_column").agg(F.sum("records").alias("records"))


def build_with_quarantine(
    spark: SparkSession, data_dir: str, target_dir: str, namespace: str = "credit_marts", quarantine: str = "credit_quarantine"
) -> tuple[DataFrame, DataFrame]:
    """Set failing raw rows aside, then build and test the model from the others; return (failures, data-test report).

    Rows set aside are in the tables ``quarantine.application_train`` and ``quarantine.bureau``,
    replaced on each run. Payment records have no declared test of their own and all stay.
    """
    raw = RawTables(spark, data_dir)
    target_dir, overrides, reports = target_dir.rstrip("/"), {}, []
    for name, judged, id_column in ((APPLICATIONS, judged_applications(raw.applications), "application_id"), (BUREAU, judged_credits(raw.bureau), "bureau_credit_id")):
        stored = publish_table(judged, quarantine, f"{name}_judged", f"{target_dir}/judged/{name}")
        publish_table(rows_set_aside(stored, id_column), quarantine, name, f"{target_dir}/quarantine/{name}")
        overrides[name] = f"{target_dir}/kept/{name}-{uuid.uuid4().hex[:12]}"
        kept_rows(stored).write.parquet(overrides[name])
        reports.append(failure_report(stored, name, id_column))
    _, tests = build_marts(spark, data_dir, f"{target_dir}/marts", namespace, overrides)
    return reports[0].unionByName(reports[1]), tests
