import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import jobs, language
from starsift.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

ALPHABETS = {"latin": "abcdefgh", "greek": "αβγδεζηθ", "rare": "stuvwxyz"}


@pytest.fixture(scope="module")
def labelled(spark):
    langs = ["latin"] * 150 + ["greek"] * 40 + ["rare"] * 3
    rows = [
        (i, generate_text(i, 30, ALPHABETS[lang]), lang) for i, lang in enumerate(langs)
    ]
    rows += [rows[0]] * 90 + [
        (900, None, "ghost"),
        (901, "text", None),
        (None, "", "latin"),
    ]
    return add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))


@pytest.fixture(scope="module")
def learned(labelled):
    return language.train(labelled, max_examples=45)


def test_identifies_language_of_held_out_documents(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    predictions_df = (
        jobs.document_languages(spark, data_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    n, accuracy, mean_score = predictions_df.agg(
        F.count("*"), F.avg(F.expr("int(lang = lang_pred)")), F.avg("score")
    ).first()
    assert 250 < n < 420 and accuracy > 0.99 and abs(mean_score - accuracy) < 0.02


def test_small_sample_covers_all_languages_regardless_of_partitioning(
    labelled, learned
):
    retrained = language.train(labelled.repartition(5), max_examples=45)
    assert learned.languages == ("greek", "latin", "rare")
    assert np.array_equal(retrained.weights, learned.weights)


def test_assigns_language_and_score_to_edge_case_texts(spark, learned):
    mostly_greek = generate_text(1, 500, ALPHABETS["latin"]) + generate_text(
        2, 90_000, ALPHABETS["greek"]
    )
    texts = [
        None,
        "",
        "12 !? \U0001f600",
        "ΑΒΓ ΔΕ",
        generate_text(7, 9, ALPHABETS["rare"]),
        mostly_greek,
    ]
    actual = collect_sorted_tuples(language.identify(documents(spark, texts), learned))
    assert [row[1] for row in actual] == ["und", "und", "und", "greek", "rare", "greek"]
    assert [row[2] for row in actual[:3]] == [0, 0, 0] and all(
        0.5 < r[2] <= 1 for r in actual[3:]
    )


def test_drops_only_unidentified_rows(spark, learned):
    docs = documents(spark, ["abc def", None, "42", "αβ γδ"])
    identified_df = language.drop_unidentified(docs.union(docs), learned)
    assert identified_df.columns == docs.columns
    assert collect_sorted_tuples(identified_df, "doc_id") == [(0,), (0,), (3,), (3,)]


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, ["some words"])
    assert collect_sorted_tuples(language.identify(docs, language.train(docs))) == [
        (0, "und", 0.0)
    ]


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    ones = np.ones(2, np.float32)
    examples = [
        Example(np.array([i % 3, rng.integers(3, 600)]), ones, i % 3)
        for i in range(300)
    ]
    weights = Ftrl(l1=2.0).fit(examples, 600, 3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    labels = [rng.choice(3, p=probs) for probs in softmax(logits)]
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
