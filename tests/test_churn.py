"""Churn examples, votes and evaluation against reference SQL; sweep and ensemble laws."""

import pytest
from pyspark.sql import Row
from shelfwise.plans import churn
from tests.conftest import data_root

SQL_JOBS = ["churn_examples", "ensemble_votes", "confusion_matrix", "classification_metrics"]


def test_votes_example(spark):
    df = spark.createDataFrame([Row(a=1, b=0)])
    r = df.select(churn.vote(["a", "b"], 1).alias("one_of_two"), churn.majority(["a", "b"]).alias("maj")).first()
    assert (r.one_of_two, r.maj) == (1, 0)


def test_sweep_and_ensemble(spark):
    src = f"{data_root()}/sf0.1"
    sweep = churn.classifier_sweep_job(spark, src).collect()
    assert sorted(r.family for r in sweep) == ["boosted_trees", "decision_tree", "logistic_regression",
                                               "random_forest"]
    assert all(r.trials >= 1 and 0 <= r.f1 <= 1 and 0 <= r.accuracy <= 1 for r in sweep)
    examples = churn._examples(spark, src)
    out = churn.churn_ensemble(spark, examples, src).collect()
    assert len(out) == 9
    for r in out:
        for v in (r.accuracy, r.precision, r.recall, r.f1):
            assert 0 <= v <= 1
    stored = spark.table("shelfwise.churn_predictions").collect()
    ranked = [r.family for r in sorted(sweep, key=lambda r: (-r.f1, r.family))]
    for row in stored:
        votes = [row[f] for f in ranked]
        assert row.all_4 == int(sum(votes) >= 4)
        assert row.top3_2_of_3 == int(sum(votes[:3]) >= 2)
        assert row.majority == int(sum(votes) >= 3)


def test_trials_are_compared_without_ranking_their_scores(spark, monkeypatch):
    def ranked(long):
        raise AssertionError("F1 and accuracy need no AUC")

    monkeypatch.setattr(churn.E, "roc_auc", ranked)
    scored = spark.createDataFrame([(1, 1.0), (1, 0.0), (0, 0.0), (0, 0.0)], f"{churn.LABEL} int, prediction double")
    assert churn._macro_f1(scored) == (pytest.approx((2 / 3 + 0.8) / 2), 0.75)
