"""The models of a comparison share one reading of the splits and one set of lags."""

from gridloom.operators.features import (
    HYBRID_FEATURES,
    build_feature_table,
    with_history_features,
)
from gridloom.plans import training
from gridloom.plans.inputs import read_split_days


def test_a_comparison_reads_the_days_once_and_trains_the_usual_models(
    spark, small_dir, tmp_path, monkeypatch
):
    jobs = training.train_hybrid_model, training.train_sequence_model
    alone = [
        sorted(job(spark, small_dir, str(tmp_path / "alone")).collect()) for job in jobs
    ]
    reads = []

    def counting(read):
        return lambda *arguments: reads.append(read.__name__) or read(*arguments)

    for name in ("written_splits", "model_days"):
        monkeypatch.setattr(training, name, counting(getattr(training, name)))
    work = training.open_workspace(spark, small_dir, str(tmp_path / "together"))
    assert training.compare_models(work).count() > 0
    assert reads == ["written_splits"]
    steps = training.train_hybrid, training.train_sequence
    assert [sorted(step.current(work).collect()) for step in steps] == alone


def test_shared_history_gives_the_same_table_for_any_horizon(spark, small_dir):
    days = read_split_days(spark, small_dir)
    shared = with_history_features(days)
    assert with_history_features(shared).sameSemantics(shared)
    for horizon in (1, 14):
        found, expected = (
            build_feature_table(one, HYBRID_FEATURES, horizon) for one in (shared, days)
        )
        assert found.columns == expected.columns
        assert sorted(found.collect()) == sorted(expected.collect())
