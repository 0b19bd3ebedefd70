"""CSV sources: typed reads, bad-record accounting and quarantine.

Raw files are cut into records and parsed with a declared schema in permissive mode, so a malformed
record becomes a row whose ``_corrupt_record`` holds its text instead of
failing the load. Column pruning would let bad values in unread columns slip
through, so each file is parsed once, whole, into a staged Parquet copy.

A record may take several lines, where a quoted text holds line breaks. Files are still read in
splits: each line tells whether it has an odd number of quotes, and of these lines each pair
opens and closes such a text. Nothing is collected for that. Per-split counts give the lines
and odd lines before each split, a table whose size is bounded by the number of input
splits, not by the data; only lines of longer records are shuffled to be joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
LINE = "_line_number"
LINES = "_line_count"

# Declared raw schemas of the three source files, in file column order.
RAW_SCHEMAS = {
    "application_train": (
        "SK_ID_CURR bigint, TARGET bigint, NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, "
        "FLAG_OWN_REALTY boolean, CNT_CHILDREN bigint, AMT_INCOME_TOTAL double, AMT_CREDIT double, "
        "AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, "
        "NAME_FAMILY_STATUS string, NAME_HOUSING_TYPE string, OCCUPATION_TYPE string, DAYS_BIRTH bigint, "
        "DAYS_EMPLOYED bigint, REGION_RATING_CLIENT bigint, EXT_SOURCE_2 double, EXT_SOURCE_3 double, "
        "ORGANIZATION_TYPE string"
    ),
    "bureau": (
        "SK_ID_BUREAU bigint, SK_ID_CURR bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, DAYS_CREDIT bigint, "
        "CREDIT_DAY_OVERDUE bigint, DAYS_CREDIT_ENDDATE double, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, "
        "AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string"
    ),
    "installments_payments": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER bigint, "
        "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"
    ),
}

# Reader and writer options that keep text exactly as it is (no trimming).
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}

# An empty field is null, and a quoted empty text stays a text. Spark can only tell them apart if
# null is read as something that no text is: a single zero character.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\x00"}


def _schema(schema: str | T.StructType) -> T.StructType:
    return T.StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Read a CSV file with one header row; infer types when no schema is given."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(_schema(schema)).csv(path)


def csv_records(spark: SparkSession, path: str, staging_dir: str) -> DataFrame:
    """The records of CSV files: ``value`` (their text), ``_file``, ``_line_number`` and ``_line_count``.

    In a file whose quotes don't pair up, a quoted text has no end; each of its lines is then a record.
    """
    odd = F.regexp_count("value", F.lit('"')) % 2 == 1
    (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            "value",
            odd.cast("long").alias("_odd"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row_id"),
        )
        .write.mode("overwrite")
        .parquet(staging_dir)
    )
    lines = spark.read.parquet(staging_dir)
    splits = lines.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first"), F.sum("_odd").alias("_quotes"))
    before = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file",
        "_split",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.coalesce(F.sum("_quotes").over(before), F.lit(0)).alias("_quotes_before"),
        (F.sum("_quotes").over(Window.partitionBy("_file")) % 2 == 0).alias("_paired"),
    )
    line = F.col("_offset") + (F.col("_row_id") - F.col("_first")) + F.lit(1)
    numbered = lines.join(offsets, ["_file", "_split"]).withColumn(LINE, line)

    turn = F.col("_quotes_before") + F.row_number().over(Window.partitionBy("_file", "_split").orderBy(LINE))
    ends = numbered.where((F.col("_odd") == 1) & F.col("_paired")).select("_file", LINE, F.floor((turn - 1) / 2).alias("_pair"))
    spans = ends.groupBy("_file", "_pair").agg(F.min(LINE).alias("_start"), F.max(LINE).alias("_stop"))
    inside = spans.select("_file", "_start", F.explode(F.sequence("_start", "_stop")).alias(LINE))
    placed = numbered.select("_file", LINE, "value").join(inside, ["_file", LINE], "left")

    single = placed.where("_start is null").select("_file", LINE, F.lit(1).cast("long").alias(LINES), "value")
    own = F.array_sort(F.collect_list(F.struct(LINE, "value")))
    longer = placed.where("_start is not null").groupBy("_file", F.col("_start").alias(LINE)).agg(F.count("*").alias(LINES), F.array_join(own["value"], "\n").alias("value"))
    return single.unionByName(longer).withColumn("value", F.regexp_replace("value", "\r$", ""))


def read_csv_permissive(spark: SparkSession, path: str, schema: str | T.StructType, staging_dir: str) -> DataFrame:
    """Typed rows plus ``_corrupt_record`` (the text of a malformed record), ``_line_number`` and ``_line_count``.

    The file is parsed once, with every column, into Parquet under
    ``staging_dir`` (a folder on shared storage owned by the caller's run).
    Later counts and filters read that copy, so Spark never re-parses the CSV
    with only some columns, which would hide bad values in the pruned ones.
    Line 1 of each file is its header. A blank line counts, and is malformed
    where the schema has more than one column.
    """
    typed = _schema(schema)
    with_corrupt = T.StructType(typed.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    options = {**READ_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "multiLine": "true"}
    blank = F.when(F.trim("value") == "", F.col("value")) if len(typed.fields) > 1 else F.lit(None).cast("string")
    records = csv_records(spark, path, f"{staging_dir.rstrip('/')}/lines").where(F.col(LINE) > 1)
    row = F.from_csv("value", with_corrupt.simpleString()[len("struct<") : -1].replace(":", " "), options)
    parsed = records.select(row.alias("_row"), blank.alias("_blank"), LINE, LINES)
    columns = [F.col("_row")[f.name].alias(f.name) for f in typed.fields]
    parsed.select(*columns, F.coalesce("_blank", F.col("_row")[CORRUPT]).alias(CORRUPT), LINE, LINES).write.mode("overwrite").parquet(f"{staging_dir.rstrip('/')}/records")
    return spark.read.parquet(f"{staging_dir.rstrip('/')}/records")


def bad_record_counts(parsed: DataFrame) -> DataFrame:
    """One row: data lines and bad lines of a permissive parse."""
    return parsed.agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col(CORRUPT).isNotNull(), F.lit(1))).alias("bad_records"),
    )


def good_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col(CORRUPT).isNull()).select(*columns)


def bad_lines(parsed: DataFrame, table_name: str) -> DataFrame:
    """Malformed lines with their position and exact text."""
    return parsed.where(F.col(CORRUPT).isNotNull()).select(
        F.lit(table_name).alias("table_name"),
        F.col(LINE).cast("long").alias("line_number"),
        F.col(CORRUPT).alias("raw_line"),
    )


def quarantine_bad_records(
    spark: SparkSession, path: str, schema: str | T.StructType, table_name: str, quarantine_dir: str
) -> DataFrame:
    """Write every malformed line of a CSV file to ``quarantine_dir`` and return them."""
    parsed = read_csv_permissive(spark, path, schema, f"{quarantine_dir.rstrip('/')}/_parsed")
    bad_lines(parsed, table_name).write.mode("overwrite").parquet(f"{quarantine_dir.rstrip('/')}/{table_name}")
    return spark.read.parquet(f"{quarantine_dir.rstrip('/')}/{table_name}")
