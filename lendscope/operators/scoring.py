"""A default-probability model on application, segment and credit-history features.

Features are assembled with DataFrame expressions from the applicant view and
the zero-filled credit profile; missing values are imputed, scaled and fed to
Spark ML's logistic regression, which trains with distributed gradient
aggregation. Discrimination is measured as the area under the ROC curve on a
held-back share of labelled applications.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.operators.history import applicant_credit_profile

NUMERIC_FEATURES = [
    "ext_score_2", "ext_score_3", "credit_to_income_ratio", "annuity_to_income_ratio", "age_years",
    "employment_years", "children_count", "region_rating", "prior_credit_count", "external_debt_log",
    "late_payment_rate",
]
CATEGORICAL_FEATURES = ["contract_type", "income_band", "education"]
HELD_BACK_PERCENT = 20


def model_features(applicants: DataFrame, bureau_roll: DataFrame, installment_roll: DataFrame) -> DataFrame:
    """One row per application with the model's numeric and categorical inputs."""
    keep = [c for c in NUMERIC_FEATURES if c in applicants.columns] + CATEGORICAL_FEATURES
    profile = applicant_credit_profile(applicants, bureau_roll, installment_roll, keep=keep)
    return profile.select(
        "application_id",
        F.col("is_default").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES if c not in ("external_debt_log", "prior_credit_count", "late_payment_rate")],
        F.col("prior_credit_count").cast("double").alias("prior_credit_count"),
        F.col("late_payment_rate").cast("double").alias("late_payment_rate"),
        (F.signum(F.col("external_debt").cast("double")) * F.log1p(F.abs(F.col("external_debt").cast("double")))).alias(
            "external_debt_log"
        ),
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL_FEATURES],
    )


def default_model_pipeline() -> Pipeline:
    imputed = [f"{c}_imp" for c in NUMERIC_FEATURES]
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    onehot = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
            StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
            VectorAssembler(inputCols=imputed, outputCol="_numeric"),
            StandardScaler(inputCol="_numeric", outputCol="_scaled"),
            VectorAssembler(inputCols=["_scaled", *onehot], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def train_default_model(features: DataFrame) -> PipelineModel:
    return default_model_pipeline().fit(features)


def evaluate_default_model(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Fit on most labelled rows and report AUC on the held-back rest (one row)."""
    own_place = F.pmod(F.xxhash64("application_id"), F.lit(100))
    train, held_back = features.where(own_place >= HELD_BACK_PERCENT), features.where(own_place < HELD_BACK_PERCENT)
    model = train_default_model(train)
    scored = model.transform(held_back)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    counts = train.agg(F.count(F.lit(1)).alias("train_rows"), F.sum("label").cast("long").alias("train_defaults")).crossJoin(
        held_back.agg(F.count(F.lit(1)).alias("held_back_rows"), F.sum("label").cast("long").alias("held_back_defaults"))
    )
    return counts.select(
        "train_rows", "train_defaults", "held_back_rows", "held_back_defaults",
        F.lit(float(auc)).alias("held_back_auc"),
        F.lit(len(NUMERIC_FEATURES) + len(CATEGORICAL_FEATURES)).alias("feature_columns"),
    )


def score_applications(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Default probability per application."""
    return model.transform(features).select(
        "application_id", vector_to_array(F.col("probability"))[1].alias("default_probability")
    )


def equal_parts(df: DataFrame, order: list[str], parts: int, location: str) -> DataFrame:
    """``df`` with its ``part`` from 1 to ``parts`` in sort order; sizes differ by at most one, larger ones first.

    The sorted rows are written to ``location`` with the number of the task that held them.
    A row's place is its rank there plus the rows of earlier tasks, so no task sees all rows.
    """
    df.orderBy(*order).withColumn("_task", F.spark_partition_id()).write.parquet(location)
    rows = df.sparkSession.read.parquet(location)
    tasks = rows.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(F.lit(0)).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(Window.partitionBy(F.lit(0))).alias("_all"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_task").orderBy(*order)) - 1
    size, larger = F.floor(F.col("_all") / parts), F.col("_all") % parts
    in_larger = larger * (size + 1)
    part = F.when(F.col("_place") < in_larger, F.floor(F.col("_place") / (size + 1))).otherwise(
        larger + F.floor(F.try_divide(F.col("_place") - in_larger, size))
    )
    placed = rows.join(tasks, "_task").withColumn("_place", place)
    return placed.withColumn("part", (part + 1).cast("long")).select(*df.columns, "part")


def default_model_calibration(features: DataFrame, location: str) -> DataFrame:
    """Predicted and observed default rate per decile of predicted risk.

    Applications whose id is divisible by 5 are held back; the model is fitted on the others.
    """
    held_back = F.col("application_id") % 5 == 0
    model = train_default_model(features.where(~held_back))
    scored = model.transform(features.where(held_back)).select(
        "application_id", "label", vector_to_array(F.col("probability"))[1].alias("default_probability")
    )
    deciles = equal_parts(scored, ["default_probability", "application_id"], 10, location)
    return deciles.groupBy(F.col("part").alias("decile")).agg(
        F.count(F.lit(1)).alias("applicants"),
        F.avg("default_probability").alias("mean_predicted"),
        F.sum("label").cast("long").alias("defaults"),
        F.avg("label").alias("observed_rate"),
    )
