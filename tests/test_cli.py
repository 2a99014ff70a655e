import csv
import shlex
from pathlib import Path

import pytest

from starsift.cli import main
from starsift.plans import catalog
from starsift.sources.csv_files import REVIEW_HEADER
from tests.support import collect_sorted_tuples


@pytest.fixture
def starsift(spark):
    return lambda command: main(shlex.split(command))


@pytest.fixture
def source(tmp_path):
    reviews = [("", 5, "good"), ("r", 1, "bad"), ("r", 1, "bad"), ("s", 5, " ")]
    with (tmp_path / "reviews.csv").open("w", newline="") as file:
        rows = (
            [review_id, "p", "u", "n", 0, 0, score, 0, "s", text]
            for review_id, score, text in reviews
        )
        csv.writer(file).writerows([REVIEW_HEADER, *rows])
    return tmp_path / "reviews.csv"


def test_streaming_commands_end_to_end_from_csv_to_report(
    spark, starsift, source, odd_dir, tmp_path
):
    topic_arg = f"--topic {tmp_path}/topic"
    model_path = f"{odd_dir}/model_weights.parquet"

    def run_stream(command, name):
        starsift(
            f"{command} --output {tmp_path}/{name} --checkpoint {tmp_path}/checkpoints/{name}"
        )
        return f"{tmp_path}/{name}"

    starsift(f"publish --source {source} {topic_arg}")
    scored_path = run_stream(
        f"score-stream {topic_arg} --scorer {model_path} --tasks 2 --reload", "scored"
    )
    starsift(
        f"run sentiment_by_rating --data-dir {scored_path} --save {tmp_path}/report"
    )
    read_parquet = spark.read.parquet
    assert collect_sorted_tuples(read_parquet(f"{tmp_path}/report")) == [
        (1, "negative", 1),
        (5, "positive", 1),
    ]

    run_stream(
        f"watch-live accuracy --stream-output {scored_path} --save {tmp_path}/report",
        "accuracy",
    )
    assert (
        collect_sorted_tuples(read_parquet(f"{tmp_path}/report"), "n", "accuracy")
        == [(3, 1.0)] * 6
    )
    run_stream(
        f"watch-products {topic_arg} --model {model_path} --save {tmp_path}/report",
        "products",
    )
    assert collect_sorted_tuples(
        read_parquet(f"{tmp_path}/report"), "product_id", "n_negative"
    ) == [("p", 2)]
    assert collect_sorted_tuples(
        read_parquet(run_stream(f"deduplicate {topic_arg}", "once")), "review_id"
    ) == [("0",), ("r",)]
    assert read_parquet(run_stream(f"archive {topic_arg}", "raw")).count() == 3
    typed_path = run_stream(f"archive {topic_arg} --schema 'score int'", "typed")
    assert collect_sorted_tuples(read_parquet(typed_path), "score") == [
        (1,),
        (1,),
        (5,),
    ]


def test_promoted_model_can_score_reviews(spark, starsift, source, odd_dir, tmp_path):
    (tmp_path / "run.toml").write_text(f"""
        source = "{source}"
        lexicon = "{odd_dir}/lexicon.parquet"
        model = "{odd_dir}/model_weights.parquet"
        output = "{tmp_path}/out"
        promotion_threshold = 0.75
    """)
    starsift(f"evaluate --config {tmp_path}/run.toml --run-id r1")
    model_uri = f"stage:{tmp_path}/out/models/review-sentiment/Staging"
    starsift(
        f"score --reviews {tmp_path}/out/raw --scorer {model_uri} --output {tmp_path}/predicted"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/predicted"), "prediction", "model_version"
    ) == [(label, "1") for label in ("negative", "negative", "positive", "unknown")]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(catalog.jobs()) <= set(capsys.readouterr().out.split())


def test_docs_describe_every_job():
    docs = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert [name for name in catalog.jobs() if f"| `{name}` |" not in docs] == []


def test_job_rejects_unsupported_flag(starsift, odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="takes no --output"):
        starsift(f"run top_products --data-dir {odd_dir} --output {tmp_path}")


def test_submit_labels_all_texts_including_edge_cases(
    spark, starsift, odd_dir, tmp_path
):
    texts_path = f"{odd_dir}/realtime_predictions.parquet"
    table_args = (
        f"--reviews {odd_dir}/reviews.parquet --word-forms {odd_dir}/word_forms.parquet"
    )
    starsift(f"submit {table_args} --texts {texts_path} --output {tmp_path}")
    for name in ("tfidf", "word2vec"):
        submission_df = spark.read.csv(str(tmp_path / name), header=True).dropna()
        assert submission_df.count() == spark.read.parquet(texts_path).count()


def test_time_range_and_limit_are_passed_to_job(spark, starsift, data_dir, tmp_path):
    filter_args = "--start 2025-03-01 --end 2025-03-03T00:00+02:00 --limit 3"
    starsift(
        f"run recent_previews --data-dir {data_dir} {filter_args} --save {tmp_path}"
    )
    predictions_df = spark.read.parquet(f"{data_dir}/realtime_predictions.parquet")
    filtered_df = predictions_df.filter(
        "processed_at <= timestamp '2025-03-02 22:00:00Z'"
    )
    actual = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)), "processed_at", "id"
    )
    assert actual == collect_sorted_tuples(filtered_df, "processed_at", "id")[-3:]
