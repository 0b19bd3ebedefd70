"""Per-applicant rollups kept current while records arrive as a stream.

Records are read with Structured Streaming, staged with the same projection
as the batch build, and aggregated per applicant by Spark's stateful
aggregation in update mode. Progress and aggregation state live in the
query's checkpoint folder, so a restarted query resumes where it stopped and
re-delivers an unfinished batch under the same epoch id.

Each micro-batch's changed applicants are appended to a stored table with
``foreachBatch``. Rows carry full aggregate values, not increments, and the newest
row of an applicant counts, so replaying an epoch after a restart changes nothing.
A batch writes only what it changed and becomes visible whole (see
``lendscope.sources.versions``); when there are many parts, they are merged into one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.bands import delinquency_bucket
from lendscope.functions.measures import count_where, money_total, positive_total, row_count, total_or_zero
from lendscope.operators import history, staging
from lendscope.sources.csv_files import RAW_SCHEMAS
from lendscope.sources.raw import source_location
from lendscope.sources.versions import MERGE_PARTS, VersionLog

#: Orders the stored rows of one applicant.
TURN = "_turn"


def raw_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one raw table.

    A table that is a folder is streamed as its part files land in it. Otherwise files
    named after the table are streamed as they land beside it.
    """
    location = source_location(folder, table)
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return reader.parquet(location)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(location.rpartition("/")[0])


def newest_rows(rows: DataFrame, key: str) -> DataFrame:
    """Of the rows of each key, the one that was stored last."""
    values = F.struct(*(c for c in rows.columns if c != key))
    return rows.groupBy(key).agg(F.max_by(values, TURN).alias("_row")).select(key, "_row.*").select(*rows.columns)


def upsert_by_key(batch: DataFrame, table_dir: str, key: str) -> None:
    """Store the rows of ``batch``; they stand for all earlier rows of their keys."""
    log = VersionLog(batch.sparkSession, table_dir)
    parts = log.parts()
    turn = int(parts.get("turn", ["0"])[0]) + 1
    folders = [*parts.get("rows", []), log.write(batch.withColumn(TURN, F.lit(turn)), "rows")]
    if len(folders) >= MERGE_PARTS:
        folders = [log.write(newest_rows(log.read(folders), key), "rows")]
    log.commit(f"turn-{turn}", {"rows": folders, "turn": [str(turn)]})


def read_rollup(spark: SparkSession, table_dir: str, key: str = "application_id") -> DataFrame:
    """The current row of each key of a stored table."""
    log = VersionLog(spark, table_dir)
    return newest_rows(log.read(log.parts()["rows"]), key).drop(TURN)


def installment_state(staged: DataFrame) -> DataFrame:
    """Additive per-applicant sums over paid payment records (streaming-safe)."""
    late = F.col("days_late") > 0
    return history.paid_installments(staged).groupBy("application_id").agg(
        row_count().alias("installment_count"),
        count_where(late).alias("late_payment_count"),
        F.sum(F.when(late, F.col("days_late"))).alias("late_days_total"),
        money_total(positive_total(F.col("payment_shortfall"))).alias("total_shortfall"),
    )


def bureau_state(staged: DataFrame) -> DataFrame:
    """Per-applicant bureau aggregates (streaming-safe)."""
    return staged.groupBy("application_id").agg(
        row_count().alias("prior_credit_count"),
        count_where(F.col("credit_status") == history.ACTIVE_STATUS).alias("active_credit_count"),
        count_where(F.col("credit_status") == history.BAD_DEBT_STATUS).alias("bad_debt_count"),
        money_total(F.sum("credit_sum")).alias("total_credit_sum"),
        money_total(total_or_zero(F.col("credit_debt"))).alias("total_credit_debt"),
        money_total(total_or_zero(F.col("credit_overdue"))).alias("total_credit_overdue"),
        F.max("days_overdue").alias("max_days_overdue"),
    )


def _run(query_df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint_dir: str, mode: str, available_now: bool):
    writer = query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_installment_rollup(
    payments: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Start the streaming payment rollup; returns the running query."""
    state = installment_state(staging.stg_installments(payments))
    return _run(state, lambda df, epoch: upsert_by_key(df, table_dir, "application_id"), checkpoint_dir, "update", available_now)


def start_bureau_rollup(bureau: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the streaming bureau rollup; returns the running query."""
    state = bureau_state(staging.stg_bureau(bureau))
    return _run(state, lambda df, epoch: upsert_by_key(df, table_dir, "application_id"), checkpoint_dir, "update", available_now)


def start_delinquency_counts(
    payments: DataFrame, applicant_keys: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Start running record counts per days-past-due bucket for modelled applicants.

    The stream is joined to the (static) applicant keys; the result has at
    most six rows, so each batch replaces the whole small table.
    """
    staged = staging.stg_installments(payments).join(applicant_keys.select("application_id"), "application_id", "inner")
    counts = staged.groupBy(delinquency_bucket(F.col("days_late")).alias("delinquency_bucket")).agg(
        row_count().alias("records")
    )

    def sink(df: DataFrame, epoch: int) -> None:
        log = VersionLog(df.sparkSession, table_dir)
        log.commit(f"epoch-{epoch}", {"counts": [log.write(df.coalesce(1), "counts")]})

    return _run(counts, sink, checkpoint_dir, "complete", available_now)


def read_delinquency_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    log = VersionLog(spark, table_dir)
    return log.read(log.parts()["counts"])


def finish_installment_rollup(stored: DataFrame) -> DataFrame:
    return history.finish_installment_rollup(stored).select(*history.INSTALLMENT_ROLLUP_COLUMNS)


def finish_bureau_rollup(stored: DataFrame) -> DataFrame:
    return stored.select(*history.BUREAU_ROLLUP_COLUMNS)


# Incremental merge of payment batches into a stored rollup (batch API).


def merge_payment_batch(spark: SparkSession, table_dir: str, raw_batch: DataFrame, batch_id: str) -> bool:
    """Merge one batch of raw payment records into the stored per-applicant sums; tell whether that was done.

    The batch's own sums are stored beside earlier ones and add up with them, so no
    other applicant's row is touched. A batch counts once, however often it is merged. One
    that stopped part-way left nothing behind, and other batches needn't wait for it.
    """
    log = VersionLog(spark, table_dir)
    if log.has(batch_id):
        return False
    folders = [*log.parts().get("sums", []), log.write(installment_state(staging.stg_installments(raw_batch)), "sums")]
    if len(folders) >= MERGE_PARTS:
        folders = [log.write(history.merged_sums(log.read(folders)), "sums")]
    log.commit(batch_id, {"sums": folders})
    return True


def stored_installment_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """The payment rollup over all merged batches."""
    log = VersionLog(spark, table_dir)
    return finish_installment_rollup(history.merged_sums(log.read(log.parts()["sums"])))
