"""The credit model over one set of raw tables, built lazily.

``CreditModel`` names every relation of the build as a lazy ``DataFrame``:
staging, rollups, dimension, facts, marts and the applicant profile. Nothing
is computed until an action runs, and each relation is defined once, so any
report composed from it shares one logical plan that Catalyst prunes and
fuses as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import core, history, insights, marts, staging
from lendscope.sources.raw import RawTables


class CreditModel:
    """Lazy relations of the credit build over one set of raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def from_dir(
        cls, spark: SparkSession, data_dir: str, overrides: Mapping[str, str] | None = None
    ) -> CreditModel:
        return cls(RawTables(spark, data_dir, overrides))

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    # Staging

    @cached_property
    def stg_applications(self) -> DataFrame:
        return staging.stg_applications(self.raw.applications)

    @cached_property
    def stg_bureau(self) -> DataFrame:
        return staging.stg_bureau(self.raw.bureau)

    @cached_property
    def stg_installments(self) -> DataFrame:
        return staging.stg_installments(self.raw.payments)

    # Rollups

    @cached_property
    def bureau_rollup(self) -> DataFrame:
        return history.bureau_rollup(self.stg_bureau)

    @cached_property
    def installment_rollup(self) -> DataFrame:
        return history.installment_rollup(self.stg_installments)

    # Dimension and facts

    @cached_property
    def applicants(self) -> DataFrame:
        """Fact and dimension columns of each application in one pass."""
        return core.applicant_view(self.stg_applications)

    @cached_property
    def dim_applicants(self) -> DataFrame:
        return core.dim_applicants(self.stg_applications)

    @cached_property
    def fct_applications(self) -> DataFrame:
        return core.fct_applications(self.stg_applications)

    @cached_property
    def applicant_keys(self) -> DataFrame:
        return self.stg_applications.select("application_id")

    @cached_property
    def fct_bureau_credits(self) -> DataFrame:
        return core.fct_bureau_credits(self.stg_bureau, self.applicant_keys)

    @cached_property
    def fct_installments(self) -> DataFrame:
        return core.fct_installments(self.stg_installments, self.applicant_keys)

    @cached_property
    def applicant_buckets(self) -> DataFrame:
        """Payment records per modelled applicant and days-past-due bucket."""
        return insights.applicant_buckets(self.stg_installments, self.applicant_keys)

    @cached_property
    def scoped_installments(self) -> DataFrame:
        """Staged payment records of modelled applicants (the rows behind the fact)."""
        return core.scope_to_applicants(self.stg_installments, self.applicant_keys)

    # Profile and marts

    def profile(self, keep: list[str] | None = None, history_flag: bool = False) -> DataFrame:
        return history.applicant_credit_profile(
            self.applicants, self.bureau_rollup, self.installment_rollup, keep, history_flag
        )

    @cached_property
    def flagged_profile(self) -> DataFrame:
        """Profile with segment, product and a paid-history flag, for slicing."""
        return self.profile(keep=["contract_type", "income_band", "education"], history_flag=True)

    @cached_property
    def applicant_credit_profile(self) -> DataFrame:
        return self.profile().select(*history.PROFILE_COLUMNS)

    @cached_property
    def credit_history_risk(self) -> DataFrame:
        return marts.credit_history_risk(self.applicant_credit_profile)

    @cached_property
    def default_by_segment(self) -> DataFrame:
        return marts.default_by_segment(self.applicants)

    @cached_property
    def portfolio_exposure(self) -> DataFrame:
        return marts.portfolio_exposure(self.applicants)

    @cached_property
    def portfolio_kpis(self) -> DataFrame:
        return marts.portfolio_kpis(self.fct_applications)

    # Analyses

    @cached_property
    def applicants_with_employment_status(self) -> DataFrame:
        """Application view plus the raw employment status, in one pass over the raw rows."""
        raw = self.raw.applications
        status = insights.employment_status(F.col("DAYS_EMPLOYED")).alias("status")
        return core.applicant_view(staging.stg_applications(raw, carry=[status])).select(
            "application_id", "is_default", "credit_to_income_ratio", "status"
        )

    # All published relations by name, plus the two raw tables with declared keys.

    def relations(self) -> dict[str, DataFrame]:
        return {
            "application_train": self.raw.applications,
            "bureau": self.raw.bureau,
            "stg_applications": self.stg_applications,
            "stg_bureau": self.stg_bureau,
            "stg_installments": self.stg_installments,
            "bureau_rollup": self.bureau_rollup,
            "installment_rollup": self.installment_rollup,
            "dim_applicants": self.dim_applicants,
            "fct_applications": self.fct_applications,
            "fct_bureau_credits": self.fct_bureau_credits,
            "fct_installments": self.fct_installments,
            "default_by_segment": self.default_by_segment,
            "portfolio_exposure": self.portfolio_exposure,
            "credit_history_risk": self.credit_history_risk,
        }
