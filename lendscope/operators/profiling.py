"""Profiles of the raw sources and reconciliations across build layers.

These reports read the raw tables directly (before any cleaning) and compare
them with the staged and modelled relations, so losses, orphans and sentinel
values are visible as counts rather than hidden by the build.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.casts import NOT_EMPLOYED_SENTINEL, lenient_decimal, lenient_int
from lendscope.functions.measures import count_where, rate, row_count

# Raw columns that staging reads leniently, per table: (column, reads as integer).
LENIENT_COLUMNS = {
    "application_train": [
        ("AMT_INCOME_TOTAL", False), ("AMT_CREDIT", False), ("AMT_ANNUITY", False), ("AMT_GOODS_PRICE", False),
        ("DAYS_BIRTH", True), ("DAYS_EMPLOYED", True), ("REGION_RATING_CLIENT", True),
        ("EXT_SOURCE_2", False), ("EXT_SOURCE_3", False),
    ],
    "bureau": [
        ("DAYS_CREDIT", True), ("CREDIT_DAY_OVERDUE", True), ("AMT_CREDIT_SUM", False),
        ("AMT_CREDIT_SUM_DEBT", False), ("AMT_CREDIT_SUM_OVERDUE", False),
    ],
    "installments_payments": [
        ("NUM_INSTALMENT_NUMBER", True), ("NUM_INSTALMENT_VERSION", True), ("DAYS_INSTALMENT", True),
        ("DAYS_ENTRY_PAYMENT", True), ("AMT_INSTALMENT", False), ("AMT_PAYMENT", False),
    ],
}


def value_losses(raw: DataFrame, table_name: str, columns: Sequence[tuple[str, bool]]) -> DataFrame:
    """Per column: non-null raw values, and those the lenient conversion turns into null."""
    types = {f.name: f.dataType for f in raw.schema.fields}
    aggs = []
    for name, as_int in columns:
        col = F.col(name)
        staged = lenient_int(col, types[name]) if as_int else lenient_decimal(col, types[name])
        aggs += [count_where(col.isNotNull()).alias(f"{name}__n"), count_where(col.isNotNull() & staged.isNull()).alias(f"{name}__lost")]
    totals = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.col(f"{name}__n").alias("raw_non_null"),
                F.col(f"{name}__lost").alias("lost"),
            )
            for name, _ in columns
        ]
    )
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def raw_value_losses(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Values each raw table loses to lenient staging conversions, per column."""
    parts = [value_losses(raw_tables[t], t, cols) for t, cols in LENIENT_COLUMNS.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def ids_per_key(raw: DataFrame, name: str) -> DataFrame:
    """Raw rows per applicant id (nulls included as one key)."""
    return raw.groupBy(F.col("SK_ID_CURR").alias("application_id")).agg(row_count().alias(name))


def orphan_applicant_ids(train: DataFrame, test: DataFrame, bureau: DataFrame, payments: DataFrame) -> DataFrame:
    """Applicant ids found in bureau or payment rows but not among labelled applications.

    Both child tables are first reduced to one row per id, so the joins that
    follow are at id grain however many rows one applicant owns.
    """
    b = ids_per_key(bureau, "bureau_rows").where(F.col("application_id").isNotNull())
    p = ids_per_key(payments, "payment_rows").where(F.col("application_id").isNotNull())
    ids = b.join(p, "application_id", "full_outer")
    labelled = train.select(F.col("SK_ID_CURR").alias("application_id"))
    held_out = test.select(F.col("SK_ID_CURR").alias("application_id"), F.lit(True).alias("_held_out")).distinct()
    return (
        ids.join(labelled, "application_id", "left_anti")
        .join(held_out, "application_id", "left")
        .select(
            F.col("application_id").cast("long").alias("application_id"),
            F.coalesce(F.col("bureau_rows"), F.lit(0)).alias("bureau_rows"),
            F.coalesce(F.col("payment_rows"), F.lit(0)).alias("payment_rows"),
            F.coalesce(F.col("_held_out"), F.lit(False)).alias("held_out"),
        )
    )


def _unmatched_rows(child: DataFrame, train_ids: DataFrame) -> DataFrame:
    """Child rows whose id is null or not a labelled application, from per-id counts."""
    per_id = ids_per_key(child, "_rows")
    # A null id never matches, so it stays among the unmatched rows.
    unmatched = per_id.join(train_ids, per_id["application_id"] == train_ids["_id"], "left_anti")
    return unmatched.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n"))


def source_profile(train: DataFrame, bureau: DataFrame, payments: DataFrame) -> DataFrame:
    """One row: class balance, employment sentinel share, unknown gender and orphan child rows."""
    apps = train.agg(
        row_count().alias("applications"),
        count_where(F.col("TARGET") == 1).alias("defaults"),
        count_where(F.col("DAYS_EMPLOYED") == NOT_EMPLOYED_SENTINEL).alias("sentinel_rows"),
        count_where(F.col("CODE_GENDER") == "XNA").alias("xna_gender_rows"),
    )
    train_ids = train.select(F.col("SK_ID_CURR").alias("_id")).where(F.col("_id").isNotNull())
    ob = _unmatched_rows(bureau, train_ids).select(F.col("n").alias("orphan_bureau_rows"))
    op = _unmatched_rows(payments, train_ids).select(F.col("n").alias("orphan_payment_rows"))
    return apps.crossJoin(ob).crossJoin(op).select(
        "applications",
        "defaults",
        rate(F.col("defaults"), F.col("applications"), 4).alias("default_rate"),
        "sentinel_rows",
        rate(F.col("sentinel_rows"), F.col("applications"), 4).alias("sentinel_share"),
        "xna_gender_rows",
        "orphan_bureau_rows",
        "orphan_payment_rows",
    )


def layer_totals(layer: str, df: DataFrame, applications: str, defaults: str | None, summed: bool) -> DataFrame:
    """Application and default totals of one layer (row counts or summed mart columns)."""
    apps = F.sum(applications) if summed else row_count()
    defs = F.sum(defaults) if defaults else F.lit(None)
    return df.agg(apps.cast("long").alias("applications"), defs.cast("long").alias("defaults")).select(
        F.lit(layer).alias("layer"), "applications", "defaults"
    )


def reconcile_layers(layers: Sequence[DataFrame]) -> DataFrame:
    """Compare each layer's totals with the first (raw) layer's."""
    result = layers[0]
    for part in layers[1:]:
        result = result.unionByName(part)
    raw = layers[0].select(F.col("applications").alias("_raw_apps"), F.col("defaults").alias("_raw_defaults"))
    return (
        result.crossJoin(raw)
        .select(
            "layer",
            "applications",
            "defaults",
            F.when(F.col("defaults").isNotNull(), rate(F.col("defaults"), F.col("applications"), 4)).alias("default_rate"),
            (
                F.coalesce(F.col("applications") == F.col("_raw_apps"), F.lit(False))
                & (F.col("defaults").isNull() | F.coalesce(F.col("defaults") == F.col("_raw_defaults"), F.lit(False)))
            ).alias("matches"),
        )
    )
