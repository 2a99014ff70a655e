from collections import Counter

import pytest

from starsift.models.locations import open_model
from starsift.operators.inference import with_predictions
from starsift.plans.retraining import retrain, retrain_served_model
from starsift.sources.runs import ModelRegistry, RunLog
from starsift.sources.tables import read_table
from tests.support import make_df, records, collect_sorted_tuples


def test_retrained_model_beats_majority_baseline_and_can_be_served(
    spark, data_dir, tmp_path
):
    rows = records(retrain_served_model(spark, data_dir, str(tmp_path)), "review_id")
    holdout = [row for row in rows if row["held_out"]]
    accuracy = sum(row["new_prediction"] == row["true_label"] for row in holdout) / len(
        holdout
    )
    baseline_accuracy = max(
        Counter(row["true_label"] for row in holdout).values()
    ) / len(holdout)
    assert (
        0.2 <= len(holdout) / len(rows) <= 0.3 and accuracy >= baseline_accuracy + 0.08
    )
    assert (
        rows[0]["new_accuracy"] == pytest.approx(accuracy, abs=5e-5)
        and rows[0]["registered"]
    )

    staged_model = open_model(
        spark, f"stage:{tmp_path}/models/review-sentiment/Staging"
    )
    scored_df = with_predictions(read_table(spark, data_dir, "reviews"), staged_model)
    served_predictions = collect_sorted_tuples(
        scored_df.filter("score IS NOT NULL AND error IS NULL"),
        "review_id",
        "prediction",
    )
    assert served_predictions == [
        (row["review_id"], row["new_prediction"]) for row in rows
    ]


def test_vocabulary_excludes_holdout_tokens_and_failed_quality_gate_is_logged(
    spark, model, tmp_path
):
    rows = [(i, "x" * (1 + i // 2), 1 + 4 * (i // 2 % 2)) for i in range(160)]
    reviews_df = make_df(spark, "review_id long, text string, score int", rows)
    registry = ModelRegistry(spark, str(tmp_path), "m")
    run_log = RunLog(spark, f"{tmp_path}/runs", "r")
    result_df = retrain(reviews_df, model, registry, run_log)

    vocabulary = {
        token
        for (token,) in collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/m/copies/*"), "token"
        )
    }
    assert all(
        (rows[i][1] in vocabulary) != held_out
        for i, held_out in collect_sorted_tuples(result_df, "review_id", "held_out")
    )
    assert collect_sorted_tuples(run_log.read("retraining"), "registered") == [(False,)]
    with pytest.raises(LookupError):
        registry.in_stage()


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert retrain_served_model(spark, empty_dir).collect() == []
