"""Deliveries in any split give the relations of one build; predictor strength equals counting all pairs."""

import random

import pytest
from fixtures import raw_applications, raw_bureau, raw_payments, write_raw

from lendscope.functions.casts import MONEY
from lendscope.operators import insights, predictors
from lendscope.plans.build import MARTS
from lendscope.plans.model import CreditModel
from lendscope.plans.refresh import MartStore
from lendscope.sources.raw import RAW_TABLES
from lendscope.sources.versions import VersionLog


def as_text(df):
    return sorted(str(tuple(row)) for row in df.collect())


@pytest.fixture(scope="module")
def raw(spark):
    return dict(zip(RAW_TABLES, (raw_applications(spark), raw_bureau(spark), raw_payments(spark)), strict=True))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_gives_the_relations_of_one_build(spark, raw, scratch_dir, seed, monkeypatch):
    monkeypatch.setattr("lendscope.plans.refresh.MERGE_PARTS", 2)
    pick = random.Random(seed)
    store, parts = MartStore(spark, f"{scratch_dir}/store", f"t_refresh_{seed}"), [{}, {}, {}]
    for name, df in raw.items():
        own = [[], [], []]
        for row in df.collect():
            # Applications tend to come late, so that credits and payments wait for them.
            own[pick.choice([1, 2] if name == "application_train" else [0, 1, 2])].append(row)
        for part, rows in zip(parts, own):
            if rows:
                part[name] = spark.createDataFrame(rows, df.schema)
    for i, part in enumerate(parts):
        if i == 2:
            commit = VersionLog.commit
            monkeypatch.setattr(VersionLog, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
            before = as_text(store.relations()["credit_history_risk"])
            with pytest.raises(KeyboardInterrupt):
                store.deliver("d2", part)
            monkeypatch.setattr(VersionLog, "commit", commit)
            assert as_text(store.relations()["credit_history_risk"]) == before
        assert store.deliver(f"d{i}", part)
        assert not store.deliver(f"d{i}", part)
    whole = CreditModel.from_dir(spark, write_raw(spark, f"{scratch_dir}/raw", *raw.values())).relations()
    for name, df in store.relations().items():
        assert df.columns == whole[name].columns, name
        assert as_text(df) == as_text(whole[name]), name
    assert as_text(spark.table(f"t_refresh_{seed}.fct_installments")) == as_text(whole["fct_installments"])


def test_records_are_stored_once_and_found_when_their_application_comes(spark, raw, scratch_dir):
    store = MartStore(spark, f"{scratch_dir}/store", "t_refresh_once")
    late = {name: df for name, df in raw.items() if name == "application_train"}
    store.deliver("records", {name: df for name, df in raw.items() if name not in late})
    assert store.relations()["fct_installments"].isEmpty() and store.relations()["fct_bureau_credits"].isEmpty()
    store.deliver("applications", late)
    keys = {row.SK_ID_CURR for row in late["application_train"].collect()}
    for name, fact in (("bureau", "fct_bureau_credits"), ("installments_payments", "fct_installments")):
        assert store.relations()[fact].count() == sum(row.SK_ID_CURR in keys for row in raw[name].collect()) > 0
    # Neither delivery copies records that still wait: each relation is one of those published, or sums of them.
    stored = set(store.log.parts())
    assert stored == {*RAW_TABLES, "dim_applicants", "fct_applications", "fct_bureau_credits", "fct_installments", "bureau_sums", "payment_sums", *MARTS}


def test_predictor_strength_counts_all_pairs(spark, scratch_dir):
    pick = random.Random(5)
    rows = [(pick.choice([0, 0, 1]), pick.choice([None, *range(6)]), pick.random(), 3, None) for _ in range(300)]
    table = spark.createDataFrame(rows, "is_default int, few int, many double, same int, none double").repartition(4)

    def written(df):
        df.write.parquet(f"{scratch_dir}/values")
        return spark.read.parquet(f"{scratch_dir}/values")

    found = {r.predictor: r for r in predictors.predictor_strength(table, written, ["few", "many", "same", "none"]).collect()}
    for k, name in enumerate(["few", "many", "same", "none"], 1):
        # Values are compared to nine places.
        known = [(r[0], round(r[k], 9)) for r in rows if r[k] is not None]
        ones, zeros = ([v for d, v in known if d == outcome] for outcome in (1, 0))
        pairs = len(ones) * len(zeros)
        auc = sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / pairs if pairs else None
        assert (found[name].applications, found[name].defaults) == (len(known), len(ones))
        assert found[name].auc == (None if auc is None else pytest.approx(auc, abs=1e-12))
        assert found[name].strength == (None if auc is None else pytest.approx(abs(2 * auc - 1), abs=1e-12))


def test_debt_to_income_rounds_like_other_ratios(spark):
    row = spark.sql("SELECT CAST(4499.999 AS DECIMAL(38,9)) AS debt, CAST(1000000 AS DECIMAL(24,9)) AS income")
    found = row.select(insights.debt_to_income(row.debt, row.income).alias("ratio"))
    assert found.schema["ratio"].dataType == MONEY
    assert float(found.first().ratio) == 0.004
