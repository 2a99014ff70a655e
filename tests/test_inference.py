import math
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from starsift import schemas
from starsift.models.base import BatchModel
from starsift.models.word_weights import START_TOKEN, word_weight_model
from starsift.operators.inference import (
    PROBABILITY_COLUMNS,
    propagate_request_failures,
    with_predictions,
    with_probabilities,
)
from tests.support import make_df, records, texts, collect_sorted_tuples


@pytest.fixture
def brittle_model():
    class FaultInjectingModel(BatchModel):
        name, version, max_tokens = "brittle", "7", 512

        def load(self):
            def predict(batch):
                values = batch.to_pylist()
                if "poison" in values:
                    raise RuntimeError("cannot read this")
                return np.array(
                    [[0, 0, np.nan if value == "nan" else 1] for value in values]
                )

            return predict

    return FaultInjectingModel()


def test_probabilities_are_softmax_of_logits_for_truncated_text(spark, model):
    values = ["GOOD, good2bad", "", "x " * 511 + "bad awful", "awful " * 512, None]
    scored_df = with_probabilities(texts(spark, values), model)
    rows = [
        row[1:]
        for row in collect_sorted_tuples(
            scored_df, "review_id", *PROBABILITY_COLUMNS, "model_label"
        )
    ]
    logits = [(-0.5, 0.5, 2.0), (0.0, 0.5, 0.0), (1.5, 0.5, -1.0)]
    for row, expected in zip(rows, logits):
        assert row[:3] == pytest.approx(np.exp(expected) / np.exp(expected).sum())
    assert [row[3] for row in rows[:3]] == ["positive", "neutral", "negative"]
    assert rows[3:] == [(1.0, 0.0, 0.0, "negative"), (None, None, None, None)]


def test_rejects_weights_exceeding_max_words_before_scoring(weights):
    word_weight_model(weights, max_words=weights.count())
    with pytest.raises(ValueError, match="at most 2 word weights"):
        word_weight_model(weights, max_words=2)


def test_start_token_weights_set_initial_logits(spark):
    weights = make_df(
        spark, schemas.MODEL_WEIGHTS, [(START_TOKEN, 1, 0, 0), ("start", 0, 0, 2)]
    )
    scored_df = with_probabilities(
        texts(spark, ["", START_TOKEN]), word_weight_model(weights)
    )
    assert collect_sorted_tuples(scored_df, "review_id", "model_label") == [
        (0, "negative"),
        (1, "positive"),
    ]


def test_inference_failure_nulls_only_affected_rows(spark, brittle_model):
    values = ["a", "poison", "b", "nan", None, *"cdefg", "poison"]
    scored_df = with_probabilities(texts(spark, values).coalesce(1), brittle_model)
    assert collect_sorted_tuples(
        scored_df.filter("model_label IS NULL"), "review_id", "model_pos"
    ) == [(i, None) for i in (1, 3, 4, 10)]
    assert scored_df.filter("model_label = 'positive'").count() == 7


def test_predictions_include_error_reason_and_model_metadata(spark, brittle_model):
    reviews_df = texts(
        spark, ["5/5", "\N{NO-BREAK SPACE}", "Poison!", "far too long"]
    ).coalesce(1)
    valid, *failed = records(
        with_predictions(reviews_df, brittle_model, max_chars=8), "review_id"
    )
    assert (valid["cleaned_text"], valid["prediction"], valid["error"]) == (
        "",
        "positive",
        None,
    )
    assert valid["confidence"] == pytest.approx(math.e / (2 + math.e))
    assert (valid["model_name"], valid["model_version"]) == ("brittle", "7")
    assert valid["api_latency_ms"] >= 0
    for row, reason in zip(
        failed, ["blank", "RuntimeError: cannot read this", "exceeds 8"]
    ):
        assert reason in row["error"]
        assert (row["prediction"], row["class_id"], row["confidence"]) == (
            "unknown",
            -1,
            0.0,
        )
        assert row["api_latency_ms"] is None


def test_model_load_error_fails_job(spark):
    class MissingWeightsModel(BatchModel):
        def load(self):
            raise FileNotFoundError("no weights")

    with pytest.raises(PythonException, match="no weights"):
        with_probabilities(texts(spark, ["a"]), MissingWeightsModel()).collect()


def test_model_failure_propagates_only_within_its_request(spark, brittle_model):
    reviews_df = texts(spark, ["a", "poison", "b", "c", "d"])
    requests_df = reviews_df.withColumn("request", F.when(F.col("review_id") < 2, 1))
    result_df = propagate_request_failures(
        with_predictions(requests_df, brittle_model), "request"
    )
    rows = collect_sorted_tuples(
        result_df, "review_id", "prediction", "error", "request_failed"
    )
    assert [row[1:] for row in rows] == [
        *[("unknown", "RuntimeError: cannot read this", 2)] * 2,
        *[("positive", None, 0)] * 3,
    ]


def test_pickled_model_runs_without_package_installed(model, tmp_path):
    script = """
import pickle, sys, pyarrow
sys.modules["starsift"] = None
print(pickle.load(sys.stdin.buffer).load()(pyarrow.array(["good"])).argmax())
"""
    command = [sys.executable, "-c", script]
    assert (
        subprocess.check_output(command, input=cloudpickle.dumps(model), cwd=tmp_path)
        == b"2\n"
    )
