"""Small hand-made raw tables with boundary cases (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from lendscope.sources.csv_files import RAW_SCHEMAS

APPLICATIONS = [
    # SK_ID_CURR, TARGET, contract, gender, car, income, credit, annuity, education, birth, employed
    (1, 0, "Cash loans", "M", "Y", 99999.99, 200000.0, 10000.0, "Higher education", -9131, -365),
    (2, 1, "Cash loans", "F", "N", 100000.0, 250000.0, 12345.0, "Lower secondary", -9132, -366),
    (3, 0, "Cash loans", "XNA", "true", 150000.0, 500000.0, None, "Lower secondary", -12784, 365243),
    (4, 0, "Revolving loans", "F", "y", 200000.0, 300000.0, 15000.0, "Higher education", -16437, -1461),
    (5, 1, "Cash loans", "M", "false", 350000.0, 700000.0, 35000.0, "Higher education", -20089, 10),
    (6, 0, "Revolving loans", "F", None, 0.0, 50000.0, 2500.0, "Higher education", -23742, 0),
    (7, 1, "Cash loans", None, "Yes", None, 100000.0, 5000.0, "Higher education", None, None),
    (8, 0, "Cash loans", "M", "N", 10000000.0, 5000000.0, 1234496.0, "Higher education", -14610, -3653),
]

BUREAU = [
    # SK_ID_BUREAU, SK_ID_CURR, status, overdue days, sum, debt, overdue
    (11, 1, "Active", 0, 1000.0, 400.0, 0.0),
    (12, 1, "Closed", 5, 2000.0, None, None),
    (13, 2, "Bad debt", 120, None, None, 50.0),
    (14, 3, "Sold", 0, 500.0, -25.0, 0.0),
    (15, 99, "Active", 0, 900.0, 900.0, 0.0),
]

PAYMENTS = [
    # SK_ID_CURR, copies, DAYS_ENTRY_PAYMENT, AMT_PAYMENT
    (1, 1, -200.0, 100.0),
    (1, 1, -205.0, 120.0),
    (2, 9, -200.0, 100.0),
    (2, 1, -170.0, 60.0),
    (3, 3, -200.0, 100.0),
    (3, 1, -169.0, 100.0),
    (3, 1, None, None),
    (4, 1, None, None),
    (5, 1, -140.0, 100.0),
    (5, 1, -139.0, 100.0),
    (5, 1, -110.0, 100.0),
    (5, 1, -109.0, 99.5),
    (99, 1, -199.0, 100.0),
]


def _schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(RAW_SCHEMAS[name])


def raw_applications(spark: SparkSession, rows=APPLICATIONS):
    out = []
    for (sk, target, contract, gender, car, income, credit, annuity, edu, birth, employed) in rows:
        out.append((sk, target, contract, gender, car, True, 0, income, credit, annuity, None, "Working", edu,
                    "Married", "Owned", None, birth, employed, 2, 0.5, 0.5, "Business"))
    return spark.createDataFrame(out, _schema("application_train"))


def raw_bureau(spark: SparkSession, rows=BUREAU):
    out = [(b, c, s, "cur 1", -100, od, None, amt, debt, ovd, "Consumer loan") for (b, c, s, od, amt, debt, ovd) in rows]
    return spark.createDataFrame(out, _schema("bureau"))


def raw_payments(spark: SparkSession, rows=PAYMENTS):
    out = []
    for i, (c, copies, paid_day, paid_amt) in enumerate(rows):
        for _ in range(copies):
            out.append((1000 + i, c, 1.0, 1, -200.0, paid_day, 100.0, paid_amt))
    return spark.createDataFrame(out, _schema("installments_payments"))


def write_raw(spark: SparkSession, folder: str, applications=None, bureau=None, payments=None) -> str:
    """Write the three raw tables as Parquet into ``folder`` and return it."""
    (applications or raw_applications(spark)).write.mode("overwrite").parquet(f"{folder}/application_train.parquet")
    (bureau or raw_bureau(spark)).write.mode("overwrite").parquet(f"{folder}/bureau.parquet")
    (payments or raw_payments(spark)).write.mode("overwrite").parquet(f"{folder}/installments_payments.parquet")
    held_out_row = (99,) + APPLICATIONS[0][1:]
    test = raw_applications(spark, [held_out_row]).drop("TARGET")
    test.write.mode("overwrite").parquet(f"{folder}/application_test.parquet")
    return folder
