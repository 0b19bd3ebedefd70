"""Every version of each applicant's attributes, across full reloads of the applications.

The dimension itself only knows the latest load. The history keeps what earlier loads said, so a
report can be reproduced as it was. Current versions and ended ones are stored apart: a load
rewrites the current ones and appends those that it ends, so old versions are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.sources.versions import MERGE_PARTS, VersionLog

KEY = "application_id"


class ApplicantHistory:
    """The versions stored under ``root``, a folder on shared storage. Loads are numbered upwards."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = VersionLog(spark, root)

    def take_in(self, load: int, applicants: DataFrame) -> bool:
        """Compare a full load of the dimension with the current versions; tell whether that was done.

        An applicant whose attributes all stay the same, nulls being equal, keeps the version.
        One who changed or is missing has it ended. A load counts once, and a load that stopped
        part-way is taken in again. Raises ``ValueError`` for a load older than the latest.
        """
        parts, latest = self.log.parts(), self.log.latest_change()
        if latest is not None and load <= int(latest):
            if load < int(latest):
                raise ValueError(f"load {load} is older than load {latest}, which the history has taken in")
            return False
        new = applicants.withColumn("valid_from", F.lit(load).cast("long"))
        if not parts:
            self.log.commit(str(load), {"current": [self.log.write(new, "current")], "ended": []})
            return True
        old = self.log.read(parts["current"])
        both = old.alias("old").join(new.alias("new"), KEY, "full_outer")
        attributes = [c for c in applicants.columns if c != KEY]
        # The first load of a version is never null, so it tells which side has the applicant.
        same = F.col("old.valid_from").isNotNull() & F.col("new.valid_from").isNotNull()
        for c in attributes:
            same &= F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
        began = F.when(same, F.col("old.valid_from")).otherwise(F.col("new.valid_from")).alias("valid_from")
        current = both.where("new.valid_from is not null").select(KEY, *(F.col(f"new.{c}") for c in attributes), began)
        ended = both.where(F.col("old.valid_from").isNotNull() & ~same).select(
            KEY, *(F.col(f"old.{c}") for c in attributes), F.col("old.valid_from"), F.lit(load).cast("long").alias("valid_to")
        )
        folders = [*parts["ended"], self.log.write(ended, "ended")]
        if len(folders) >= MERGE_PARTS:
            folders = [self.log.write(self.log.read(folders), "ended")]
        self.log.commit(str(load), {"current": [self.log.write(current, "current")], "ended": folders})
        return True

    def versions(self) -> DataFrame:
        """All versions: valid from one load up to, but not including, another; current ones have no end."""
        parts = self.log.parts()
        rows = self.log.read(parts["current"]).withColumn("valid_to", F.lit(None).cast("long"))
        if parts["ended"]:
            rows = rows.unionByName(self.log.read(parts["ended"]))
        attributes = [c for c in rows.columns if c not in (KEY, "valid_from", "valid_to")]
        return rows.select(KEY, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *attributes)

    def as_of(self, load: int) -> DataFrame:
        """The dimension as it was after a load."""
        then = self.versions().where((F.col("valid_from") <= load) & (F.col("valid_to").isNull() | (F.col("valid_to") > load)))
        return then.drop("valid_from", "valid_to", "is_current")
