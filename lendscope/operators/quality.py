"""Data-quality checks that return their violations as DataFrames.

An empty result means the check passes. Row checks on one relation are
gathered into a single aggregation so each relation is scanned once;
uniqueness and relationship checks aggregate child keys before comparing them,
so a key held by a third of all rows costs one partially aggregated row per
task, never a hot join partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.bands import (
    AGE_BAND_OTHER,
    AGE_BANDS,
    DELINQUENCY_SEVERITY,
)
from lendscope.functions.measures import count_where, row_count

# Declared domains of the checked columns (exact values).
OUTCOME_VALUES = [0, 1]
GENDER_VALUES = ["M", "F", "Unknown"]
CREDIT_STATUS_VALUES = ["Active", "Closed", "Sold", "Bad debt"]
AGE_BAND_VALUES = [label for _, label in AGE_BANDS] + [AGE_BAND_OTHER]
DELINQUENCY_BUCKET_VALUES = list(DELINQUENCY_SEVERITY)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-null value occurring more than once: ``key_value``, ``n_records``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(row_count().alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with its null count, from a single scan of ``df``."""
    counts = df.agg(*[count_where(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
        ).alias("c")
    ).select("c.column_name", "c.null_rows")


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per distinct non-null value outside ``values``: ``bad_value`` (text), ``n_records``."""
    col = F.col(column)
    return (
        df.where(col.isNotNull() & ~col.isin(*values))
        .groupBy(col.cast("string").alias("bad_value"))
        .agg(row_count().alias("n_records"))
    )


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no parent ``field`` (a left anti join)."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def orphan_count(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Number of orphan child rows, counted from per-key child counts.

    Children are reduced to one row per key before the anti join, so the
    join's size is bounded by the number of distinct keys, not child rows.
    """
    per_key = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_key")).agg(row_count().alias("_rows"))
    keys = parent.select(F.col(field).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    orphans = per_key.join(keys, "_key", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"))


def check_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Rows whose non-null ``column`` lies outside the bounds."""
    col = F.col(column)
    inside = F.lit(True)
    if min_value is not None:
        inside = inside & (col >= min_value if inclusive else col > min_value)
    if max_value is not None:
        inside = inside & (col <= max_value if inclusive else col < max_value)
    return df.where(col.isNotNull() & ~inside)


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` occurring more than once (nulls group together)."""
    return df.groupBy(*columns).agg(row_count().alias("n_records")).where(F.col("n_records") > 1)


def scoped(df: DataFrame, where: Column) -> DataFrame:
    """Restrict a check to rows matching ``where``."""
    return df.where(where)


@dataclass(frozen=True)
class DataTest:
    """One declared data test: its relation, kind, columns and parameters."""

    relation: str
    kind: str
    columns: tuple[str, ...]
    values: tuple = ()
    parent: tuple[str, str] | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.relation}.{','.join(self.columns)}"


def _suite() -> list[DataTest]:
    t = DataTest
    return [
        t("application_train", "unique", ("SK_ID_CURR",)),
        t("application_train", "not_null", ("SK_ID_CURR",)),
        t("bureau", "unique", ("SK_ID_BUREAU",)),
        t("bureau", "not_null", ("SK_ID_BUREAU",)),
        t("stg_applications", "unique", ("application_id",)),
        t("stg_applications", "not_null", ("application_id",)),
        t("stg_applications", "not_null", ("is_default",)),
        t("stg_applications", "accepted_values", ("is_default",), tuple(OUTCOME_VALUES)),
        t("stg_applications", "accepted_values", ("gender",), tuple(GENDER_VALUES)),
        t("stg_bureau", "unique", ("bureau_credit_id",)),
        t("stg_bureau", "not_null", ("bureau_credit_id",)),
        t("stg_bureau", "not_null", ("application_id",)),
        t("stg_bureau", "accepted_values", ("credit_status",), tuple(CREDIT_STATUS_VALUES)),
        t("stg_installments", "not_null", ("application_id",)),
        t("dim_applicants", "unique", ("application_id",)),
        t("dim_applicants", "not_null", ("application_id",)),
        t("dim_applicants", "accepted_values", ("age_band",), tuple(AGE_BAND_VALUES)),
        t("dim_applicants", "not_null", ("income_band",)),
        t("fct_applications", "unique", ("application_id",)),
        t("fct_applications", "not_null", ("application_id",)),
        t("fct_applications", "relationship", ("application_id",), parent=("dim_applicants", "application_id")),
        t("fct_applications", "not_null", ("is_default",)),
        t("fct_applications", "accepted_values", ("is_default",), tuple(OUTCOME_VALUES)),
        t("fct_applications", "range_min_0", ("credit_to_income_ratio",)),
        t("fct_bureau_credits", "unique", ("bureau_credit_id",)),
        t("fct_bureau_credits", "not_null", ("bureau_credit_id",)),
        t("fct_bureau_credits", "not_null", ("application_id",)),
        t("fct_bureau_credits", "relationship", ("application_id",), parent=("dim_applicants", "application_id")),
        t("fct_installments", "not_null", ("application_id",)),
        t("fct_installments", "relationship", ("application_id",), parent=("dim_applicants", "application_id")),
        t("fct_installments", "accepted_values", ("delinquency_bucket",), tuple(DELINQUENCY_BUCKET_VALUES)),
        t("default_by_segment", "unique_combination", ("income_band", "education")),
        t("portfolio_exposure", "unique_combination", ("contract_type", "income_band")),
        t("credit_history_risk", "unique", ("late_payment_band",)),
        t("credit_history_risk", "not_null", ("late_payment_band",)),
    ]


# The build's 35 declared data tests.
DATA_TESTS = _suite()


def _failures(test: DataTest, relations: dict[str, DataFrame]) -> DataFrame:
    """Failure count of one test as a one-row DataFrame."""
    df = relations[test.relation]
    col = test.columns[0]
    if test.kind == "unique":
        failing = check_unique(df, col)
    elif test.kind == "not_null":
        return df.agg(count_where(F.col(col).isNull()).alias("failures"))
    elif test.kind == "accepted_values":
        failing = check_accepted_values(df, col, test.values)
    elif test.kind == "relationship":
        parent, field = test.parent
        return orphan_count(df, col, relations[parent], field).select(F.col("orphan_rows").alias("failures"))
    elif test.kind == "range_min_0":
        return df.agg(count_where(F.col(col) < 0).alias("failures"))
    elif test.kind == "unique_combination":
        failing = check_unique_combination(df, list(test.columns))
    else:
        raise ValueError(f"unknown data test kind {test.kind}")
    return failing.agg(row_count().alias("failures"))


ROW_CHECKS = {"not_null", "accepted_values", "range_min_0"}


def _row_check_counts(df: DataFrame, tests: Sequence[DataTest]) -> list[Column]:
    """Failure counts of row-level tests on one relation, as aggregates over one scan."""
    out = []
    for i, test in enumerate(tests):
        col = F.col(test.columns[0])
        if test.kind == "not_null":
            failures = count_where(col.isNull())
        elif test.kind == "range_min_0":
            failures = count_where(col < 0)
        else:
            # One failure per distinct value outside the domain, as the grouped check reports.
            failures = F.count_distinct(F.when(col.isNotNull() & ~col.isin(*test.values), col))
        out.append(failures.alias(f"_t{i}"))
    return out


def run_data_tests(relations: dict[str, DataFrame], tests: Sequence[DataTest] = DATA_TESTS) -> DataFrame:
    """One row per test: relation, test kind, columns, failures and whether it passed.

    Row-level tests (not null, accepted values, range) of one relation share
    a single aggregation pass over it; uniqueness, grain and relationship tests
    each run one grouped or anti-join query. The one-row results are unioned,
    so a single action runs the whole suite. Run it over published tables so
    relations are not recomputed.
    """
    order = {id(t): i for i, t in enumerate(tests)}
    parts = []
    by_relation: dict[str, list[DataTest]] = {}
    for test in tests:
        if test.kind in ROW_CHECKS:
            by_relation.setdefault(test.relation, []).append(test)
    for relation, row_tests in by_relation.items():
        counts = relations[relation].agg(*_row_check_counts(relations[relation], row_tests))
        rows = F.array(
            *[
                F.struct(
                    F.lit(order[id(t)]).alias("_pos"), F.lit(t.relation).alias("relation"), F.lit(t.kind).alias("test"),
                    F.lit(", ".join(t.columns)).alias("columns"), F.col(f"_t{i}").cast("long").alias("failures"),
                )
                for i, t in enumerate(row_tests)
            ]
        )
        parts.append(counts.select(F.explode(rows).alias("r")).select("r.*"))
    for test in tests:
        if test.kind in ROW_CHECKS:
            continue
        parts.append(
            _failures(test, relations).select(
                F.lit(order[id(test)]).alias("_pos"),
                F.lit(test.relation).alias("relation"),
                F.lit(test.kind).alias("test"),
                F.lit(", ".join(test.columns)).alias("columns"),
                F.col("failures").cast("long").alias("failures"),
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.orderBy("_pos").drop("_pos").withColumn("passed", F.col("failures") == 0)
