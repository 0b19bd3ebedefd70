"""The applicant history over a few made-up loads."""

import pytest

from lendscope.plans.applicant_history import ApplicantHistory

# Applicant 1 never changes; 2 changes and changes back; 3 leaves and returns; 4 comes late with a missing value.
LOADS = {
    1: [(1, "a"), (2, "a"), (3, None)],
    2: [(1, "a"), (2, "b"), (4, None)],
    5: [(1, "a"), (2, "a"), (3, None), (4, None)],
}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_history_of_loads(spark, scratch_dir):
    history = ApplicantHistory(spark, f"{scratch_dir}/history")
    loads = {n: spark.createDataFrame(values, "application_id long, housing string") for n, values in LOADS.items()}
    assert [history.take_in(n, df) for n, df in loads.items()] == [True] * 3
    expected = sorted([
        (1, 1, None, True, "a"),
        (2, 1, 2, False, "a"), (2, 2, 5, False, "b"), (2, 5, None, True, "a"),
        (3, 1, 2, False, None), (3, 5, None, True, None),
        (4, 2, None, True, None),
    ], key=str)
    assert rows(history.versions()) == expected
    assert not history.take_in(5, loads[5])
    with pytest.raises(ValueError, match="older"):
        history.take_in(2, loads[2])
    assert rows(ApplicantHistory(spark, f"{scratch_dir}/history").versions()) == expected
    for n, df in loads.items():
        assert rows(history.as_of(n)) == rows(df)


def test_a_load_that_stops_is_taken_in_again(spark, scratch_dir, monkeypatch):
    history = ApplicantHistory(spark, f"{scratch_dir}/stopped")
    loads = {n: spark.createDataFrame(values, "application_id long, housing string") for n, values in LOADS.items()}
    history.take_in(1, loads[1])
    before = rows(history.versions())

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(history.log, "commit", stop)
        with pytest.raises(RuntimeError):
            history.take_in(2, loads[2])
    assert rows(history.versions()) == before
    assert history.take_in(2, loads[2])
    assert rows(history.as_of(2)) == rows(loads[2])
