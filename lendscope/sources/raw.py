"""Raw source tables: where they live and how to scan them.

A source is scanned by name from a data folder holding one Parquet file or
folder per table (``<data_dir>/<name>.parquet``). Each location can be
overridden, per call with ``overrides`` or per environment with
``LENDSCOPE_SOURCE_<NAME>`` (upper case), so a build can point one source at
another copy without touching the rest.

Scans are lazy and select columns by name, so Parquet column pruning and
filter pushdown reach the files.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

APPLICATIONS = "application_train"
HELD_OUT_APPLICATIONS = "application_test"
BUREAU = "bureau"
PAYMENTS = "installments_payments"

RAW_TABLES = (APPLICATIONS, BUREAU, PAYMENTS)


def source_location(data_dir: str, name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Resolve a source's location: explicit override, then environment, then data folder."""
    if overrides and name in overrides:
        return overrides[name]
    env = os.environ.get(f"LENDSCOPE_SOURCE_{name.upper()}")
    if env:
        return env
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def source(
    spark: SparkSession, data_dir: str, name: str, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Scan one raw table by name."""
    return spark.read.parquet(source_location(data_dir, name, overrides))


class RawTables:
    """The raw lending tables of one data folder, scanned lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str, overrides: Mapping[str, str] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = source(self.spark, self.data_dir, name, self.overrides)
        return self._cache[name]

    @property
    def applications(self) -> DataFrame:
        return self.table(APPLICATIONS)

    @property
    def held_out(self) -> DataFrame:
        return self.table(HELD_OUT_APPLICATIONS)

    @property
    def bureau(self) -> DataFrame:
        return self.table(BUREAU)

    @property
    def payments(self) -> DataFrame:
        return self.table(PAYMENTS)
