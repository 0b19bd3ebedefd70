"""Keeping the published model current while applications, credits and payments are delivered.

Each delivery adds to what is stored and reads as little of it as it can:

- New applications, and credits and payments whose application is known, are appended to the
  dimension and the facts. Records that come before their application are marked as early where
  they are stored, and stand first there. When an application arrives, only these are searched for its records.
- Credit and payment history is kept as sums per applicant. A delivery appends its own sums, which
  add up with earlier ones; when there are many parts, they are merged into one.
- Marts are computed from applications and these sums, never from all payments.

All of it becomes visible with one entry in a version log (see ``lendscope.sources.versions``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.casts import strict_int
from lendscope.operators import core, history, marts, staging
from lendscope.plans.build import MARTS, publish_view
from lendscope.sources.csv_files import RAW_SCHEMAS
from lendscope.sources.raw import APPLICATIONS, BUREAU, PAYMENTS
from lendscope.sources.versions import MERGE_PARTS, VersionLog

#: Marks stored credits and payments that came before their application.
EARLY = "_early"


def _marked(records: DataFrame, known: DataFrame) -> DataFrame:
    """Raw records with ``EARLY``: whether their application is not among the ``known`` ones.

    Early records come first in each file, so that reading just them skips most of the rest.
    """
    found = known.distinct().withColumnRenamed("application_id", "_known")
    own = strict_int(records["SK_ID_CURR"], records.schema["SK_ID_CURR"].dataType)
    marked = records.join(found, own == F.col("_known"), "left")
    return marked.select(*(records[c] for c in records.columns), F.col("_known").isNull().alias(EARLY)).sortWithinPartitions(F.col(EARLY).desc())


class MartStore:
    """The published model of one portfolio, growing by deliveries.

    ``root`` is a folder on shared storage; the relations get names in ``namespace``.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "credit_marts"):
        self.spark = spark
        self.log = VersionLog(spark, root)
        self.namespace = namespace

    def deliver(self, delivery: str, tables: Mapping[str, DataFrame]) -> bool:
        """Add the rows of some raw tables to all published relations; tell whether that was done.

        A delivery counts once: its name is noted with the version that it makes. Within a
        delivery, all rows count, equal ones too. Application ids must be unique over all
        deliveries. A delivery that stopped part-way left nothing behind and is made again.
        """
        if self.log.has(delivery):
            self.publish()
            return False
        parts = self.log.parts()

        def append(df: DataFrame, relation: str) -> DataFrame:
            folder = self.log.write(df, relation)
            parts[relation] = [*parts.get(relation, []), folder]
            return self.log.read([folder])

        def replace(df: DataFrame, relation: str) -> None:
            parts[relation] = [self.log.write(df, relation)]

        delivered = {name: tables[name] if name in tables else self.spark.createDataFrame([], RAW_SCHEMAS[name]) for name in (APPLICATIONS, BUREAU, PAYMENTS)}
        applications = staging.stg_applications(append(delivered[APPLICATIONS], APPLICATIONS))
        append(core.dim_applicants(applications), "dim_applicants")
        arrived = append(core.fct_applications(applications), "fct_applications").select("application_id")
        known = self.log.read(parts["fct_applications"]).select("application_id")

        staged = {}
        for name, stage, fact, facts in (
            (BUREAU, staging.stg_bureau, "fct_bureau_credits", lambda df: df.select(*core.FCT_BUREAU_CREDITS_COLUMNS)),
            (PAYMENTS, staging.stg_installments, "fct_installments", core.installment_facts),
        ):
            earlier = parts.get(name)
            new = append(_marked(delivered[name], known), name)
            staged[name] = stage(new)
            records = stage(new.where(~F.col(EARLY)))
            if earlier:
                waiting = stage(self.log.read(earlier).where(EARLY))
                records = records.unionByName(waiting.join(arrived, "application_id", "left_semi"))
            append(facts(records), fact)

        append(history.bureau_rollup(staged[BUREAU]), "bureau_sums")
        append(history.installment_sums(history.paid_installments(staged[PAYMENTS])), "payment_sums")
        for relation, largest in (("bureau_sums", ["max_days_overdue"]), ("payment_sums", [])):
            if len(parts[relation]) >= MERGE_PARTS:
                replace(history.merged_sums(self.log.read(parts[relation]), largest), relation)

        everyone = core.applicant_view(staging.stg_applications(self.log.read(parts[APPLICATIONS])))
        profile = history.applicant_credit_profile(everyone, self._bureau_rollup(parts), self._installment_rollup(parts))
        replace(marts.default_by_segment(everyone), "default_by_segment")
        replace(marts.portfolio_exposure(everyone), "portfolio_exposure")
        replace(marts.credit_history_risk(profile), "credit_history_risk")
        self.log.commit(delivery, parts)
        self.publish()
        return True

    def _bureau_rollup(self, parts: Mapping[str, list[str]]) -> DataFrame:
        return history.merged_sums(self.log.read(parts["bureau_sums"]), ["max_days_overdue"]).select(*history.BUREAU_ROLLUP_COLUMNS)

    def _installment_rollup(self, parts: Mapping[str, list[str]]) -> DataFrame:
        return history.finish_installment_rollup(history.merged_sums(self.log.read(parts["payment_sums"]))).select(*history.INSTALLMENT_ROLLUP_COLUMNS)

    def relations(self) -> dict[str, DataFrame]:
        """All twelve relations of the latest version."""
        parts = self.log.parts()
        return {
            "stg_applications": staging.stg_applications(self.log.read(parts[APPLICATIONS])),
            "stg_bureau": staging.stg_bureau(self.log.read(parts[BUREAU])),
            "stg_installments": staging.stg_installments(self.log.read(parts[PAYMENTS])),
            "bureau_rollup": self._bureau_rollup(parts),
            "installment_rollup": self._installment_rollup(parts),
            **{name: self.log.read(parts[name]) for name in ("dim_applicants", "fct_applications", "fct_bureau_credits", "fct_installments", *MARTS)},
        }

    def publish(self) -> None:
        """Point the published names at the latest version.

        The dimension, the facts and the marts are catalog views over their stored parts, each
        replaced in one step; staging and rollups are session views.
        """
        parts = self.log.parts()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace}")
        for name, df in self.relations().items():
            if name in parts:
                files = f"{self.log.root}/{{{','.join(parts[name])}}}"
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.namespace}.{name} AS SELECT * FROM parquet.`{files}`")
            else:
                publish_view(df, name)
