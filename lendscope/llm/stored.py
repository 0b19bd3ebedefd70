"""Reading corpus tables and keeping intermediate ones in the shared folder.

An intermediate table that several later jobs read is written once to the
folder named by ``spark.checkpoint.dir``. That cuts its lineage, so a lost
executor costs a re-read and not a recomputation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import work_location


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared folder and read back."""
    path = work_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bytes of rows that Spark hands to Python at once, unless the session sets its own limit.
BATCH_BYTES = "8m"
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_rows(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Just ``id`` and ``text`` (as UTF-8 bytes), so that no other column of the input can clash.

    Texts can be long, and a task holds several copies of the rows it works on. So the session's
    batches for Python get a limit in bytes; Spark's own is meant for short rows.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_LIMIT, None) is None:
        conf.set(BATCH_LIMIT, BATCH_BYTES)
    return df.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))


#: Keys from here on are fingerprints of whole rows, not ids.
ROW_MARKS = 2**62


def keyed_rows(df: DataFrame, id_column: str) -> DataFrame:
    """All columns as one struct ``row``, with a long ``key`` by which to find the row again.

    The key is the row's id, a whole number. Rows without an id, and rows that share one, get a fingerprint of
    the whole row instead, from ``ROW_MARKS`` on. No column of the input can clash with the job's own.
    """
    columns = [df[name] for name in df.columns]
    shared = df.where(df[id_column].isNotNull()).groupBy(df[id_column].alias("shared_id")).count().where("count > 1")
    # Written first, so that Spark knows how few these are before it joins them.
    shared = stored(shared.select("shared_id"), "shared_ids")
    mark = F.xxhash64(*columns, *(column.isNull() for column in columns)).bitwiseAND(ROW_MARKS - 1).bitwiseOR(ROW_MARKS)
    rows = df.select(mark.alias("mark"), F.struct(*columns).alias("row"))
    own = F.col(f"row.`{id_column}`")
    return rows.join(shared, own == F.col("shared_id"), "left").select(F.when(own.isNotNull() & F.col("shared_id").isNull(), own).otherwise(F.col("mark")).alias("key"), "row")


#: Rows that a task works on at once, and bytes of their texts; a longer text is worked on alone.
BATCH_ROWS, PIECE_BYTES = 2_000, 1_000_000


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch cut into runs of rows that are few and short enough to work on at once."""
    ends = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_binary(column.type) or pa.types.is_string(column.type):
            ends += np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(), dtype=np.int64)
    first, done = 0, 0
    while first < batch.num_rows:
        last = int(np.searchsorted(ends, done + PIECE_BYTES, "right"))
        last = min(max(last, first + 1), first + BATCH_ROWS, batch.num_rows)
        yield batch.slice(first, last - first)
        first, done = last, int(ends[last - 1])


#: What the worker process keeps from task to task, such as a model with the words it has met.
KEPT: dict[str, object] = {}


def keep_only(name: str | None) -> None:
    """Free what the worker process keeps under other names; its next tasks are of another kind."""
    for other in KEPT.keys() - {name}:
        del KEPT[other]


def per_batch(work: Callable[[pa.RecordBatch], pa.RecordBatch], keep: str | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function of one Arrow batch as the iterator function that ``mapInArrow`` wants.

    It gets a few rows at a time. What it makes of a text's words takes many times the text's
    size, and a worker process keeps much of the memory that it once needed. ``keep`` names what
    the function wants to find again in ``KEPT``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_only(keep)
        for batch in batches:
            for piece in _pieces(batch):
                yield work(piece)
        # The worker process waits for its next task; what it no longer needs goes back to the machine.
        pa.default_memory_pool().release_unused()

    return run
