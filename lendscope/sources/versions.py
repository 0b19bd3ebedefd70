"""Stored relations that change as a whole: a log tells which folders make up each version.

A change first writes new folders, which nobody reads yet. Then one row is added to the log, and
with it all relations move to the next version at once. A change that stops before that leaves
the earlier version as it was, and can simply be made again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of one relation that are merged into one, where its rows allow that.
MERGE_PARTS = 16

LOG_SCHEMA = "version long, change string, parts map<string, array<string>>"


class VersionLog:
    """The versions of the relations stored under ``root``. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _rows(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def parts(self) -> dict[str, list[str]]:
        """Folders of each relation in the latest version."""
        last = self._rows().orderBy(F.col("version").desc()).first()
        return dict(last.parts) if last else {}

    def latest_change(self) -> str | None:
        """Name of the change that made the latest version."""
        last = self._rows().orderBy(F.col("version").desc()).first()
        return last.change if last else None

    def has(self, change: str) -> bool:
        """Whether a change is part of the latest version."""
        return not self._rows().where(F.col("change") == change).isEmpty()

    def write(self, df: DataFrame, relation: str) -> str:
        """Write rows to a new folder, for a later :meth:`commit`."""
        folder = f"{relation}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def commit(self, change: str, parts: Mapping[str, list[str]]) -> None:
        """Make ``parts`` the latest version. The log grows by one file, which Spark moves into place whole."""
        version = (self._rows().agg(F.max("version")).first()[0] or 0) + 1
        self.spark.createDataFrame([(version, change, dict(parts))], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    def read(self, folders: list[str]) -> DataFrame:
        """All rows of some folders."""
        return self.spark.read.parquet(*(f"{self.root}/{folder}" for folder in folders))
