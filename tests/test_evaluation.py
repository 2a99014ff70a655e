import csv
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from starsift.models.locations import open_model
from starsift.operators import evaluation
from starsift.plans.evaluation import export_run_reports
from starsift.plans.evaluation_run import STAGES, EvaluationConfig, EvaluationRun
from starsift.sources.csv_files import REVIEW_HEADER
from starsift.sources.runs import RunLog
from tests.support import make_df, records, collect_sorted_tuples

LABELS_SCHEMA = "true_label string, model_label string, lexicon_label string"
NEG, NEU, POS = "negative", "neutral", "positive"


@pytest.fixture
def config(tmp_path, odd_dir):
    reviews = [
        ("x", ""),
        (5, "good"),
        (1, "awful"),
        (3, "tea"),
        (1, "bad"),
        (5, "not good"),
    ]
    with (tmp_path / "reviews.csv").open("w", newline="") as file:
        rows = (
            [i, "p", "u", "n", 0, 0, score, 0, "s", text]
            for i, (score, text) in enumerate(reviews)
        )
        csv.writer(file).writerows([REVIEW_HEADER, *rows])
    return EvaluationConfig(
        source=str(tmp_path / "reviews.csv"),
        lexicon=f"{odd_dir}/lexicon.parquet",
        model=f"{odd_dir}/model_weights.parquet",
        output=str(tmp_path / "out"),
        run_id="first",
    )


def test_classification_report_matches_hand_computed_metrics(spark):
    label_pairs = [
        (NEG, NEG),
        (NEG, POS),
        (NEU, POS),
        (POS, POS),
        (POS, POS),
        (POS, NEG),
    ]
    report = collect_sorted_tuples(
        evaluation.classification_report(make_df(spark, LABELS_SCHEMA, label_pairs))
    )
    assert {
        label: metrics for scorer, label, *metrics in report if scorer == "model"
    } == {
        NEG: [0.5, 0.5, 0.5, 2, 0.5],
        NEU: [0, 0, 0, 1, 0.5],
        POS: pytest.approx([0.5, 2 / 3, 4 / 7, 3, 0.5]),
        "macro": pytest.approx([1 / 3, 7 / 18, 5 / 14, 6, 0.5]),
        "weighted": pytest.approx([5 / 12, 0.5, 19 / 42, 6, 0.5]),
    }
    assert {row[-1] for row in report if row[0] == "lexicon"} == {0}


@pytest.mark.parametrize(
    "correct, accuracy, passed", [(79_995, 0.8, True), (79_994, 0.7999, False)]
)
def test_promotion_gate_uses_rounded_accuracy(spark, correct, accuracy, passed):
    scored_df = spark.range(100_000).selectExpr(
        "'neutral' AS true_label", f"IF(id < {correct}, 'neutral', NULL) AS model_label"
    )
    assert collect_sorted_tuples(evaluation.promotion_gate(scored_df)) == [
        (100_000, correct, accuracy, 0.8, passed)
    ]


def test_overwriting_run_reports_preserves_other_runs(
    spark, odd_dir, empty_dir, tmp_path
):
    for input_dir, run_id in [(odd_dir, "a"), (odd_dir, "b"), (empty_dir, "a")]:
        export_run_reports(spark, input_dir, str(tmp_path), run_id)
    metrics_df = spark.read.json(str(tmp_path / "metrics"))
    assert collect_sorted_tuples(metrics_df.groupBy("run_id").count()) == [
        ("a", 32),
        ("b", 32),
    ]
    params_a, params_b = records(
        spark.read.json(str(tmp_path / "parameters")), "run_id"
    )
    assert params_a["row_count"] == 0 < params_b["row_count"]
    assert (params_b["positive_threshold"], params_b["negative_threshold"]) == (
        0.05,
        -0.05,
    )


@pytest.mark.parametrize("run_id", ["", "..", "a/../..", "a*"])
def test_run_log_rejects_path_unsafe_run_ids(spark, run_id):
    with pytest.raises(ValueError):
        RunLog(spark, "runs", run_id)


def test_model_registration_is_idempotent_and_archives_previous_version(spark, config):
    run = EvaluationRun(spark, config)
    run.run()
    run.run(["evaluate", "decide"])
    assert collect_sorted_tuples(run.summary()) == [
        ("lexicon", 5, 0.8, 0.7867, False),
        ("model", 5, 1.0, 1.0, True),
    ]
    assert spark.read.csv(f"{config.output}/scored_csv", header=True).count() == 5
    assert collect_sorted_tuples(
        run.records.read("parameters"), "row_count", "max_tokens"
    ) == [(5, 512)]
    assert collect_sorted_tuples(run.versions.read(), "version", "stage") == [
        (1, "Staging")
    ]

    second_run = EvaluationRun(
        spark, replace(config, run_id="second", sample_size=2, max_tokens=9)
    )
    second_run.run()
    assert (
        collect_sorted_tuples(second_run.summary(), "n_reviews", "accuracy")
        == [(2, 1.0)] * 2
    )
    assert collect_sorted_tuples(run.versions.read(), "version", "stage") == [
        (1, "Archived"),
        (2, "Staging"),
    ]
    staged_model = open_model(
        spark, f"stage:{config.output}/models/{config.model_name}/Staging"
    )
    assert (staged_model.name, staged_model.version, staged_model.max_tokens) == (
        config.model_name,
        "2",
        9,
    )


def test_failed_run_resumes_and_skips_promotion_below_threshold(spark, config):
    failed_run = EvaluationRun(spark, replace(config, model=f"{config.model}-absent"))
    with pytest.raises(AnalysisException):
        failed_run.run()
    with pytest.raises(FileNotFoundError, match="scored"):
        failed_run.run(["evaluate"])

    resumed_run = EvaluationRun(
        spark, replace(config, source="no longer needed", promotion_threshold=1.1)
    )
    resumed_run.run(STAGES[2:])
    assert collect_sorted_tuples(resumed_run.summary(), "registered") == [(False,)] * 2
    with pytest.raises(LookupError):
        resumed_run.versions.in_stage("Staging")


def test_promotes_only_model_used_for_scoring(spark, config, weights, tmp_path):
    config = replace(config, model=str(tmp_path / "model"))
    weights.write.parquet(config.model)
    run = EvaluationRun(spark, config)
    run.run(STAGES[:3])
    with pytest.raises(ValueError, match="another run"):
        EvaluationRun(spark, replace(config, run_id="other")).run(STAGES[3:])

    weights.limit(1).write.mode("overwrite").parquet(config.model)
    run.run(STAGES[3:])
    assert (
        spark.read.parquet(run.versions.in_stage().location).count() == weights.count()
    )
