"""Runnable jobs: each takes a Spark session and a raw-data folder.

Every job reads the raw lending tables of ``data_dir`` (one Parquet file or
folder per table) and returns a lazy ``DataFrame`` with the published columns
of its report, so callers choose the action: show, write or collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import approx, core, history, insights, marts, policy, populations, portfolio_loss, predictors, profiling, quality, repayment, scoring, staging
from lendscope.plans import build, quarantine
from lendscope.plans.model import CreditModel
from lendscope.session import work_location
from lendscope.streaming import rollups


def _model(spark: SparkSession, data_dir: str) -> CreditModel:
    return CreditModel.from_dir(spark, data_dir)


def _published(df: DataFrame, name: str) -> DataFrame:
    """The relation as a stored table, replaced on each run."""
    return build.publish_table(df, "credit", name, work_location(df.sparkSession, name))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written under the shared checkpoint folder and read back."""
    path = work_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _written(relations: dict[str, DataFrame], columns: dict[str, list[str]]) -> dict[str, DataFrame]:
    """The relations, those in ``columns`` written once with just these columns.

    Checks read a relation several times. Reading it back also lets Spark count each key where
    its rows lie; straight after a join, all rows of a key are in one task.
    """
    out = dict(relations)
    for name, wanted in columns.items():
        out[name] = _stored(relations[name].select(*wanted), name)
    return out


# Relations that a join or an aggregation makes, so reading them again is costly.
DERIVED = ("fct_bureau_credits", "fct_installments", "credit_history_risk")


# Staging, dimension and facts


def stg_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged labelled applications."""
    return build.publish_view(_model(spark, data_dir).stg_applications.select(*staging.STG_APPLICATIONS_COLUMNS), "stg_applications")


def stg_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged external credit records."""
    return build.publish_view(_model(spark, data_dir).stg_bureau.select(*staging.STG_BUREAU_COLUMNS), "stg_bureau")


def stg_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged payment records with days late and shortfall."""
    return build.publish_view(_model(spark, data_dir).stg_installments.select(*staging.STG_INSTALLMENTS_COLUMNS), "stg_installments")


def dim_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed applicant dimension."""
    return _published(_model(spark, data_dir).dim_applicants, "dim_applicants")


def fct_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application fact."""
    return _published(_model(spark, data_dir).fct_applications, "fct_applications")


def fct_bureau_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """External credits of modelled applicants."""
    return _published(_model(spark, data_dir).fct_bureau_credits, "fct_bureau_credits")


def fct_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment records of modelled applicants with key, late flag and bucket."""
    return _published(_model(spark, data_dir).fct_installments, "fct_installments")


# Rollups and profile


def bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """External credit history per applicant id."""
    return build.publish_view(_model(spark, data_dir).bureau_rollup.select(*history.BUREAU_ROLLUP_COLUMNS), "bureau_rollup")


def installment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid payment history per applicant id."""
    return build.publish_view(_model(spark, data_dir).installment_rollup.select(*history.INSTALLMENT_ROLLUP_COLUMNS), "installment_rollup")


def applicant_credit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application's outcome with its zero-filled credit history."""
    return _model(spark, data_dir).applicant_credit_profile


# Marts


def credit_history_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate and balance-sheet means per late-payment band."""
    return _published(_model(spark, data_dir).credit_history_risk, "credit_history_risk")


def default_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per income band and education."""
    return _published(_model(spark, data_dir).default_by_segment, "default_by_segment")


def portfolio_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure and default rate per contract type and income band."""
    return _published(_model(spark, data_dir).portfolio_exposure, "portfolio_exposure")


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline portfolio figures in one row."""
    return _model(spark, data_dir).portfolio_kpis


# Analyses of the late-payment bands


def risk_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each band's default rate relative to the never-late band and to the portfolio."""
    return insights.risk_lift(_model(spark, data_dir).applicant_credit_profile).orderBy("late_payment_band")


def risk_gradient_late_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in default % from each late-payment band to the next worse one."""
    return insights.risk_gradient_late_bands(_model(spark, data_dir).credit_history_risk)


def measure_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest band means of prior credits and external debt."""
    return insights.measure_spread(
        _model(spark, data_dir).credit_history_risk, "late_payment_band", ["avg_prior_credits", "avg_external_debt"]
    )


def thin_file_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Never-late applicants split by whether they have any paid record."""
    return insights.thin_file_split(_model(spark, data_dir).flagged_profile)


def manual_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants late on more than a quarter of their paid installments."""
    return insights.manual_review_queue(_model(spark, data_dir).applicant_credit_profile)


def monotone_late_band_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-payment bands pooled into a ladder whose default rate never falls."""
    return insights.monotone_late_band_pooling(_model(spark, data_dir).credit_history_risk)


def credit_history_risk_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default % per late-payment band within each contract type."""
    return insights.credit_history_risk_by_product(_model(spark, data_dir).flagged_profile)


def late_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean late-payment rate per income band and education."""
    return insights.late_rate_by_segment(_model(spark, data_dir).flagged_profile)


# Analyses of segments and products


def education_gradient_within_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in default % as education rises, within each income band."""
    return insights.education_gradient_within_income(_model(spark, data_dir).default_by_segment)


def extreme_default_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The riskiest and safest income-by-education segments."""
    return insights.extreme_default_segments(_model(spark, data_dir).default_by_segment)


def extreme_leverage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product-by-income cells with the highest and lowest mean leverage."""
    return insights.extreme_leverage_segments(_model(spark, data_dir).portfolio_exposure)


def product_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default % by income band (rows) and contract type (columns)."""
    return insights.product_risk_matrix(_model(spark, data_dir).applicants)


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure, book share and default % per contract type."""
    return insights.exposure_concentration(_model(spark, data_dir).fct_applications)


def default_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default % per age band."""
    return insights.default_by_age_band(_model(spark, data_dir).applicants)


def default_by_region_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default % and exposure per home-region rating."""
    return insights.default_by_region_rating(_model(spark, data_dir).fct_applications)


def default_by_employment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default % of applicants marked not employed, employed or unknown."""
    return insights.default_by_employment_status(_model(spark, data_dir).applicants_with_employment_status)


# Analyses of payment and bureau records


def delinquency_bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, applicants and share per days-past-due bucket."""
    return insights.delinquency_bucket_distribution(_model(spark, data_dir).applicant_buckets)


def delinquency_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per income band and days-past-due bucket."""
    m = _model(spark, data_dir)
    return insights.delinquency_by_income_band(m.applicant_buckets, m.applicants)


def worst_bucket_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default % by each applicant's worst days-past-due bucket."""
    m = _model(spark, data_dir)
    return insights.worst_bucket_default_rate(m.applicant_buckets, m.fct_applications)


def default_by_bureau_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default % of applicants with no bureau record, never overdue, or overdue elsewhere."""
    m = _model(spark, data_dir)
    return insights.default_by_bureau_overdue(m.fct_applications, m.bureau_rollup)


def bureau_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits, applicants and amounts per external credit status."""
    return insights.bureau_status_summary(_model(spark, data_dir).fct_bureau_credits)


def bureau_credit_type_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debt, overdue amounts and overdue share per external credit type."""
    return insights.bureau_credit_type_exposure(_model(spark, data_dir).fct_bureau_credits)


def split_payment_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled installments with more than one payment record."""
    return history.split_payment_installments(_model(spark, data_dir).stg_installments)


def repeated_payment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment records of modelled applicants that repeat all six record-key fields."""
    return history.repeated_payment_keys(_model(spark, data_dir).scoped_installments)


def prev_loan_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment behaviour per prior loan."""
    return history.prev_loan_rollup(_model(spark, data_dir).stg_installments)


# Data quality


# Columns each check covers, as (relation, column) in report order.
UNIQUE_COLUMNS = [
    ("application_train", "SK_ID_CURR"), ("bureau", "SK_ID_BUREAU"), ("stg_applications", "application_id"),
    ("stg_bureau", "bureau_credit_id"), ("dim_applicants", "application_id"), ("fct_applications", "application_id"),
    ("fct_bureau_credits", "bureau_credit_id"),
]
NOT_NULL_COLUMNS = [
    ("application_train", "SK_ID_CURR"), ("bureau", "SK_ID_BUREAU"), ("stg_applications", "application_id"),
    ("stg_applications", "is_default"), ("stg_bureau", "bureau_credit_id"), ("stg_bureau", "application_id"),
    ("stg_installments", "application_id"), ("dim_applicants", "application_id"), ("dim_applicants", "income_band"),
    ("fct_applications", "application_id"), ("fct_applications", "is_default"),
    ("fct_bureau_credits", "bureau_credit_id"), ("fct_bureau_credits", "application_id"),
    ("fct_installments", "application_id"), ("credit_history_risk", "late_payment_band"),
]
ACCEPTED_VALUES = [
    ("stg_applications", "is_default", quality.OUTCOME_VALUES),
    ("fct_applications", "is_default", quality.OUTCOME_VALUES),
    ("stg_applications", "gender", quality.GENDER_VALUES),
    ("stg_bureau", "credit_status", quality.CREDIT_STATUS_VALUES),
    ("dim_applicants", "age_band", quality.AGE_BAND_VALUES),
    ("fct_installments", "delinquency_bucket", quality.DELINQUENCY_BUCKET_VALUES),
]
MART_GRAINS = [
    ("default_by_segment", ["income_band", "education"]),
    ("portfolio_exposure", ["contract_type", "income_band"]),
    ("credit_history_risk", ["late_payment_band"]),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of every column the build declares unique."""
    rel = _model(spark, data_dir).relations()
    return _union(
        [
            quality.check_unique(rel[r], c).select(
                F.lit(r).alias("relation"), F.lit(c).alias("column_name"),
                F.col("key_value").cast("long").alias("key_value"), "n_records",
            )
            for r, c in UNIQUE_COLUMNS
        ]
    )


def null_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every column the build declares never null (one scan per relation)."""
    rel = _model(spark, data_dir).relations()
    by_relation: dict[str, list[str]] = {}
    for r, c in NOT_NULL_COLUMNS:
        by_relation.setdefault(r, []).append(c)
    parts = [
        quality.null_counts(rel[r], cols).select(F.lit(r).alias("relation"), "column_name", "null_rows")
        for r, cols in by_relation.items()
    ]
    return _union(parts).withColumn("passed", F.col("null_rows") == 0)


def accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the declared domains of outcome, gender, credit status and bands."""
    rel = _model(spark, data_dir).relations()
    return _union(
        [
            quality.check_accepted_values(rel[r], c, values).select(
                F.lit(r).alias("relation"), F.lit(c).alias("column_name"), "bad_value", "n_records"
            )
            for r, c, values in ACCEPTED_VALUES
        ]
    )


def orphan_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose applicant id has no parent, in raw child tables and in the facts."""
    m = _model(spark, data_dir)
    rel = m.relations()
    rel["installments_payments"] = m.raw.payments
    rel = _written(rel, {name: ["application_id"] for name in ("fct_bureau_credits", "fct_installments")})
    checks = [
        ("bureau", "SK_ID_CURR", "application_train", "SK_ID_CURR"),
        ("installments_payments", "SK_ID_CURR", "application_train", "SK_ID_CURR"),
        ("fct_applications", "application_id", "dim_applicants", "application_id"),
        ("fct_bureau_credits", "application_id", "dim_applicants", "application_id"),
        ("fct_installments", "application_id", "dim_applicants", "application_id"),
    ]
    return _union(
        [
            quality.orphan_count(rel[child], col, rel[parent], field).select(
                F.lit(child).alias("relation"), F.lit(col).alias("column_name"),
                F.lit(f"{parent}.{field}").alias("parent"), "orphan_rows",
                (F.col("orphan_rows") == 0).alias("passed"),
            )
            for child, col, parent, field in checks
        ]
    )


def credit_to_income_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with a negative credit-to-income ratio (null ratios pass)."""
    fct = _model(spark, data_dir).fct_applications
    return quality.check_range(fct, "credit_to_income_ratio", min_value=0).select(
        "application_id", "credit_amount", "income_total", "credit_to_income_ratio"
    )


def mart_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each presentation mart has one row per grain value."""
    rel = _model(spark, data_dir).relations()
    return _union(
        [
            quality.check_unique_combination(rel[r], cols)
            .agg(F.count(F.lit(1)).alias("repeated_groups"))
            .select(F.lit(r).alias("relation"), F.lit(", ".join(cols)).alias("grain"), "repeated_groups")
            for r, cols in MART_GRAINS
        ]
    ).withColumn("passed", F.col("repeated_groups") == 0)


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build's 35 declared data tests with their failure counts."""
    tested = {name: sorted({c for t in quality.DATA_TESTS if t.relation == name for c in t.columns}) for name in DERIVED}
    return quality.run_data_tests(_written(_model(spark, data_dir).relations(), tested))


def raw_value_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values that lenient staging conversions turn into nulls, per column."""
    raw = _model(spark, data_dir).raw
    return profiling.raw_value_losses(
        {"application_train": raw.applications, "bureau": raw.bureau, "installments_payments": raw.payments}
    )


def orphan_applicant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant ids in child tables but not among labelled applications."""
    raw = _model(spark, data_dir).raw
    return profiling.orphan_applicant_ids(raw.applications, raw.held_out, raw.bureau, raw.payments)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance, sentinel share, unknown gender and orphan rows of the raw sources."""
    raw = _model(spark, data_dir).raw
    return profiling.source_profile(raw.applications, raw.bureau, raw.payments)


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application and default totals from the raw table through the three marts."""
    m = _model(spark, data_dir)
    return profiling.reconcile_layers(
        [
            profiling.layer_totals("application_train", m.raw.applications, "SK_ID_CURR", "TARGET", summed=False),
            profiling.layer_totals("stg_applications", m.stg_applications, "application_id", "is_default", summed=False),
            profiling.layer_totals("fct_applications", m.fct_applications, "application_id", "is_default", summed=False),
            profiling.layer_totals("default_by_segment", m.default_by_segment, "applications", "defaults", summed=True),
            profiling.layer_totals("portfolio_exposure", m.portfolio_exposure, "loans", None, summed=True),
            profiling.layer_totals("credit_history_risk", m.credit_history_risk, "applicants", "defaults", summed=True),
        ]
    )


# Build and export


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all twelve relations under the shared checkpoint folder; rows per relation.

    The data-test report is computed too; its failures never change a
    relation's rows.
    """
    target = work_location(spark, "marts")
    report, tests = build.build_marts(spark, data_dir, target, namespace="credit_marts")
    if tests is not None:
        tests.write.mode("overwrite").parquet(f"{target}/_data_tests")
    return report


def export_marts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three presentation marts to one CSV file each under the shared checkpoint folder."""
    m = _model(spark, data_dir)
    target = work_location(spark, "export")
    tables = {"default_by_segment": m.default_by_segment, "portfolio_exposure": m.portfolio_exposure,
              "credit_history_risk": m.credit_history_risk}
    return build.export_marts_csv(spark, tables, target, max_rows=100_000)


# Streaming


def streaming_installment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment records of ``data_dir`` into a stored per-applicant rollup; return it."""
    run = work_location(spark, "stream-installments")
    payments = rollups.raw_stream(spark, data_dir, "installments_payments")
    rollups.start_installment_rollup(payments, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return rollups.finish_installment_rollup(rollups.read_rollup(spark, f"{run}/table"))


def streaming_bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bureau records of ``data_dir`` into a stored per-applicant rollup; return it."""
    run = work_location(spark, "stream-bureau")
    bureau = rollups.raw_stream(spark, data_dir, "bureau")
    rollups.start_bureau_rollup(bureau, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return rollups.finish_bureau_rollup(rollups.read_rollup(spark, f"{run}/table"))


def streaming_delinquency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payment records and keep record counts per days-past-due bucket for modelled applicants."""
    run = work_location(spark, "stream-delinquency")
    payments = rollups.raw_stream(spark, data_dir, "installments_payments")
    keys = _model(spark, data_dir).applicant_keys
    rollups.start_delinquency_counts(payments, keys, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return rollups.read_delinquency_counts(spark, f"{run}/table")


# Approximate summaries


def approx_credit_to_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate leverage quantiles per income band."""
    return approx.approx_credit_to_income_quantiles(_model(spark, data_dir).applicants)


def approx_days_late_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate days-late quantiles of late payments per contract type."""
    m = _model(spark, data_dir)
    return approx.approx_days_late_quantiles(m.stg_installments, m.fct_applications)


def approx_distinct_applicants_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and approximate distinct applicants per days-past-due bucket."""
    return approx.approx_distinct_applicants_by_bucket(_model(spark, data_dir).fct_installments)


# Default model


def _features(m: CreditModel, applicants: DataFrame) -> DataFrame:
    """Model inputs, written once: every fitting stage reads them again."""
    path = work_location(m.spark, "model-features")
    scoring.model_features(applicants, m.bureau_rollup, m.installment_rollup).write.parquet(path)
    return m.spark.read.parquet(path)


def default_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default model on labelled applications; report AUC on held-back rows."""
    m = _model(spark, data_dir)
    return scoring.evaluate_default_model(spark, _features(m, m.applicants))


def default_scoring_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability of each held-out application, from a model fit on all labelled rows."""
    m = _model(spark, data_dir)
    model = scoring.train_default_model(_features(m, m.applicants))
    held_out = core.applicant_view(staging.stg_applications(m.raw.held_out, labelled=False))
    return scoring.score_applications(model, _features(m, held_out))


def default_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and observed default rate per score decile of held-back applications."""
    m = _model(spark, data_dir)
    return scoring.default_model_calibration(_features(m, m.applicants), work_location(spark, "calibration"))


# Affordability and roll rates


def annuity_burden_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default % by the share of income that the loan's annuity takes."""
    return insights.annuity_burden_bands(_model(spark, data_dir).applicants)


def bureau_debt_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """External debt relative to income per income band, beside raw debt and default %."""
    m = _model(spark, data_dir)
    return insights.bureau_debt_to_income(m.applicants, m.bureau_rollup)


def predictor_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each behaviour, debt, affordability, score and demographic measure alone tells defaulters from others."""
    profile = _model(spark, data_dir).profile(keep=predictors.APPLICATION_COLUMNS)
    return predictors.predictor_strength(predictors.with_predictors(profile), lambda df: _stored(df, "predictor-values"))


# Held-out applications


def _populations(m: CreditModel) -> tuple[DataFrame, DataFrame]:
    """Labelled and held-out applications, staged and banded alike."""
    return m.applicants, core.applicant_view(staging.stg_applications(m.raw.held_out, labelled=False))


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the mix of held-out applications differs from that of labelled ones, per attribute."""
    m = _model(spark, data_dir)
    everyone = populations.both_populations(*_populations(m))
    return populations.population_stability(populations.with_late_band(everyone, m.installment_rollup))


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of labelled and held-out applications, published as one stored table."""
    m = _model(spark, data_dir)
    everyone = populations.both_populations(*_populations(m))
    features = populations.model_feature_table(everyone, m.bureau_rollup, m.installment_rollup, m.stg_installments)
    return _published(features, "model_feature_table")


def screen_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out applications with the default rate known for their late-payment band."""
    m = _model(spark, data_dir)
    labelled, held_out = (populations.with_late_band(df, m.installment_rollup) for df in _populations(m))
    return populations.screen_new_applications(labelled, held_out)


def portfolio_loss_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit among the held-out applications that defaults in an ordinary and in a bad outcome."""
    return portfolio_loss.portfolio_loss_distribution(screen_new_applications(spark, data_dir))


def build_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model from rows that pass the declared tests; return what was set aside and why."""
    target = work_location(spark, "quarantined-build")
    failures, tests = quarantine.build_with_quarantine(spark, data_dir, target, "credit_marts_checked")
    tests.write.parquet(f"{target}/data_tests")
    return failures


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants whose worst days-past-due bucket worsens from earlier to later prior loans."""
    m = _model(spark, data_dir)
    return insights.delinquency_roll_rates(m.stg_installments, m.applicant_keys)


# Repayment over time and lending rules


def installment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each scheduled installment was paid in full, and what is still owed."""
    return repayment.installment_settlement(_model(spark, data_dir).stg_installments)


def delinquency_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of prior loans between days-past-due buckets in 30-day steps."""
    return repayment.delinquency_migration(_model(spark, data_dir).scoped_installments)


def approval_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every limit on past late payment would approve, and which defaults it would avoid."""
    return policy.approval_cutoffs(_model(spark, data_dir).profile(keep=["credit_amount"]))


def fair_lending_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often manual review falls on each demographic group."""
    applications = history.banded_profile(_model(spark, data_dir).profile(keep=policy.WATCHED_ATTRIBUTES))
    return policy.fair_lending_monitor(applications, F.col("late_payment_band") == populations.REVIEW_BAND)


def metric_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk metrics for every combination of the marts' groupings, published as a stored table."""
    m = _model(spark, data_dir)
    applications = populations.with_late_band(m.applicants, m.installment_rollup)
    return _published(policy.metric_cube(applications, policy.payment_bucket_counts(m.stg_installments)), "metric_cube")


def risk_segment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower segments that default far more than the portfolio and than each broader segment."""
    m = _model(spark, data_dir)
    return policy.risk_segment_search(populations.with_late_band(m.applicants, m.installment_rollup))
