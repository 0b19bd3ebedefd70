"""The build: load raw files, publish the model, test it, export the marts.

``build_marts`` computes and publishes all twelve relations in dependency
order. Staging and rollups are views that store no rows; the dimension, the
facts and the marts are Parquet tables replaced on every run. Downstream
relations read the *published* tables back, which cuts the lineage at each
table, so a lost executor recomputes from the last written table rather than
from the raw files. Every run writes new folders and then points the table names
at them, so nothing from a stopped run is read.

Only counts ever reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.operators import core, history, marts, quality, staging
from lendscope.sources import csv_files
from lendscope.sources.raw import RAW_TABLES, RawTables

VIEWS = ["stg_applications", "stg_bureau", "stg_installments", "bureau_rollup", "installment_rollup"]
TABLES = [
    "dim_applicants", "fct_applications", "fct_bureau_credits", "fct_installments",
    "default_by_segment", "portfolio_exposure", "credit_history_risk",
]
MARTS = ["default_by_segment", "portfolio_exposure", "credit_history_risk"]

BUILD_REPORT_SCHEMA = T.StructType(
    [T.StructField("relation", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("rows", T.LongType())]
)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation as a session view; it stores no rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, namespace: str, name: str, location: str, source: str = "parquet", **options: str) -> DataFrame:
    """Write a table beside ``location`` and register it as ``namespace.name``.

    Each run writes a folder of its own and then points the name at it in one step, so
    readers always find a whole table: the earlier one until the new one is finished. Only a
    table whose columns changed is registered anew, which takes two steps.
    """
    spark = df.sparkSession
    full_name, location = f"{namespace}.{name}", f"{location}-{uuid.uuid4().hex[:12]}"
    df.write.format(source).options(**options).save(location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    columns = T.StructType([T.StructField(field.name, field.dataType) for field in df.schema])
    if spark.catalog.tableExists(full_name):
        known = [(field.name, field.dataType) for field in spark.table(full_name).schema]
        if known == [(field.name, field.dataType) for field in columns]:
            spark.sql(f"ALTER TABLE {full_name} SET LOCATION '{location}'")
            return spark.table(full_name)
        spark.sql(f"DROP TABLE {full_name}")
    spark.catalog.createTable(full_name, path=location, source=source, schema=columns, **options)
    return spark.table(full_name)


def build_marts(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    namespace: str = "credit_marts",
    overrides: Mapping[str, str] | None = None,
    on_published: Callable[[str], None] | None = None,
    run_tests: bool = True,
) -> tuple[DataFrame, DataFrame | None]:
    """Build and publish the twelve relations; return (relation report, data-test report).

    ``on_published`` is called with each relation's name right after it is
    published, for progress reporting.
    """
    raw = RawTables(spark, data_dir, overrides)
    published: dict[str, DataFrame] = {}
    kinds: dict[str, str] = {}

    def done(name: str, df: DataFrame, kind: str) -> DataFrame:
        published[name] = df
        kinds[name] = kind
        if on_published:
            on_published(name)
        return df

    def table(name: str, df: DataFrame) -> DataFrame:
        return done(name, publish_table(df, namespace, name, f"{target_dir.rstrip('/')}/{name}"), "table")

    stg_apps = done("stg_applications", publish_view(staging.stg_applications(raw.applications), "stg_applications"), "view")
    stg_bureau = done("stg_bureau", publish_view(staging.stg_bureau(raw.bureau), "stg_bureau"), "view")
    stg_inst = done("stg_installments", publish_view(staging.stg_installments(raw.payments), "stg_installments"), "view")
    bureau_roll = done("bureau_rollup", publish_view(history.bureau_rollup(stg_bureau), "bureau_rollup"), "view")
    inst_roll = done("installment_rollup", publish_view(history.installment_rollup(stg_inst), "installment_rollup"), "view")

    dim = table("dim_applicants", core.dim_applicants(stg_apps))
    fct = table("fct_applications", core.fct_applications(stg_apps))
    keys = fct.select("application_id")
    table("fct_bureau_credits", core.fct_bureau_credits(stg_bureau, keys))
    table("fct_installments", core.fct_installments(stg_inst, keys))

    applicants = core.with_applicant_attributes(fct, dim, [c for c in core.DIM_APPLICANTS_COLUMNS if c != "application_id"])
    table("default_by_segment", marts.default_by_segment(applicants))
    table("portfolio_exposure", marts.portfolio_exposure(applicants))
    profile = history.applicant_credit_profile(fct, bureau_roll, inst_roll).select(*history.PROFILE_COLUMNS)
    table("credit_history_risk", marts.credit_history_risk(profile))

    counts = [
        published[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("relation"), F.lit(kinds[name]).alias("kind"), "rows"
        )
        for name in VIEWS + TABLES
    ]
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    report = spark.createDataFrame(report.collect(), BUILD_REPORT_SCHEMA)

    tests = None
    if run_tests:
        relations = {"application_train": raw.applications, "bureau": raw.bureau, **published}
        # The test report is 35 counts; run it now, while the published files are current.
        result = quality.run_data_tests(relations)
        tests = spark.createDataFrame(result.collect(), result.schema)
    return report, tests


def load_raw_tables(
    spark: SparkSession,
    files: Mapping[str, str],
    raw_dir: str,
    namespace: str = "raw",
    schemas: Mapping[str, str] | None = None,
    max_bad_records: int | None = None,
    with_lines: bool = False,
) -> DataFrame:
    """Load CSV files (table name to path) into raw Parquet tables, in order.

    With ``with_lines``, the tables also tell where each record stands in its file:
    ``_line_number`` of its first line and ``_line_count``.

    With ``max_bad_records``, a file with more bad lines is rejected: its table
    keeps its previous contents and no later file is attempted. Bad lines of
    every attempted file are kept in a quarantine folder beside the table.
    """
    schemas = dict(schemas or csv_files.RAW_SCHEMAS)
    rows = []
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for name in [t for t in RAW_TABLES if t in files] + [t for t in files if t not in RAW_TABLES]:
        base = f"{raw_dir.rstrip('/')}"
        parsed = csv_files.read_csv_permissive(spark, files[name], schemas[name], f"{base}/_parsed/{name}")
        counts = csv_files.bad_record_counts(parsed).collect()[0]
        data_lines, bad = int(counts["data_lines"]), int(counts["bad_records"])
        csv_files.bad_lines(parsed, name).write.mode("overwrite").parquet(f"{base}/_quarantine/{name}")
        loaded = max_bad_records is None or bad <= max_bad_records
        if loaded:
            columns = [f.name for f in T.StructType.fromDDL(schemas[name]).fields] + ([csv_files.LINE, csv_files.LINES] if with_lines else [])
            publish_table(csv_files.good_rows(parsed, columns), namespace, name, f"{base}/{name}")
        rows.append((name, data_lines, bad, data_lines - bad if loaded else 0, loaded))
        if not loaded:
            break
    schema = "table_name string, data_lines bigint, bad_records bigint, rows_loaded bigint, loaded boolean"
    return spark.createDataFrame(rows, schema)


def mart_order(name: str) -> list:
    """The published row order of each mart."""
    if name == "default_by_segment":
        keys, measure = ["income_band", "education"], "default_rate_pct"
    elif name == "portfolio_exposure":
        keys, measure = ["contract_type", "income_band"], "total_exposure"
    else:
        keys, measure = ["late_payment_band"], "default_rate_pct"
    return [F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]]


def export_marts_csv(
    spark: SparkSession,
    mart_tables: Mapping[str, DataFrame],
    export_dir: str,
    max_rows: int | None = None,
    namespace: str = "credit_exports",
) -> DataFrame:
    """Export each mart as one CSV file; one row per mart with rows in mart and rows written.

    All rows are written in the mart's order, or the first ``max_rows``. The file lies in a
    folder under ``export_dir``, and the table ``namespace.<mart>`` always names the latest whole one.
    """
    rows = []
    for name, df in mart_tables.items():
        path = f"{export_dir.rstrip('/')}/{name}"
        # Written once, so that counting it and exporting it don't compute it again.
        stored = f"{path}-rows-{uuid.uuid4().hex[:12]}"
        df.write.parquet(stored)
        mart = spark.read.schema(df.schema).parquet(stored)
        in_mart = mart.count()
        ordered = mart.orderBy(*mart_order(name))
        if max_rows is not None:
            ordered = ordered.limit(max_rows)
        publish_table(ordered.coalesce(1), namespace, name, path, "csv", **csv_files.CSV_OPTIONS)
        rows.append((name, in_mart, in_mart if max_rows is None else min(in_mart, max_rows)))
    return spark.createDataFrame(rows, "mart string, rows_in_mart bigint, rows_written bigint")
