"""Each report equals its DuckDB reference SQL on the sample data sets."""

import pytest
from compare import assert_same_rows, duckdb_rows

from lendscope.operators.sql import available, reference_sql
from lendscope.plans import jobs

# Reports whose row order is part of the result.
ORDERED = {
    "credit_history_risk", "default_by_segment", "portfolio_exposure", "default_by_age_band",
    "risk_gradient_late_bands", "education_gradient_within_income", "measure_spread",
    "extreme_default_segments", "extreme_leverage_segments", "exposure_concentration", "null_key_check",
    "orphan_reference_check", "mart_grain_check", "raw_value_losses", "reconcile_layers",
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in available() if hasattr(jobs, n)])
def test_report_matches_reference_sql(spark, data_root, name, sample):
    data_dir = f"{data_root}/{sample}"
    df = getattr(jobs, name)(spark, data_dir)
    ref_cols, ref_rows = duckdb_rows(data_dir, reference_sql(name))
    assert df.columns == ref_cols
    rows = [tuple(r) for r in df.collect()]
    assert_same_rows(rows, ref_rows, ordered=name in ORDERED)
