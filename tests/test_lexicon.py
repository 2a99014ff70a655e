import math

import pytest

from starsift.functions.labels import Thresholds
from starsift.operators.lexicon import SCORE_COLUMNS, with_lexicon_scores, word_valences
from tests.support import records, texts, collect_sorted_tuples


def normalize_valence(total):
    return total / math.sqrt(total * total + 15)


def test_valence_adjustments_match_published_rules(spark, lexicon):
    cases = {
        "(good)": [2],
        "GOOD stuff": [2.733],
        "GOOD STUFF": [2],
        "GOOD 4": [2.733],
        "very bad": [-2.293],
        "very x good": [2 + 0.293 * 0.95],
        "slightly x y good": [2 - 0.293 * 0.9],
        "very x y z good": [2],
        "Not. Very - good": [2.293 * -0.74],
        "never not good": [2 * 0.74 * 0.74],
        "good but bad but bad": [1, -3, -3],
        "but good": [3],
    }
    actual = {text: [] for text in cases}
    for row in records(
        word_valences(texts(spark, list(cases)), lexicon), "review_id", "word_no"
    ):
        actual[list(cases)[row["review_id"]]].append(row["valence"])
    assert actual == {text: pytest.approx(valences) for text, valences in cases.items()}


def test_punctuation_emphasis_boosts_only_dominant_polarity(spark, lexicon):
    cases = {
        None: (0, 0, 0, 0),
        "?! ...": (0, 0, 0, 0),
        "plain tea!": (0, 1, 0, 0),
        "good bad!!": (0.5, 0, 0.5, 0),
        "good tea?": (0, 0.25, 0.75, normalize_valence(2)),
        "good tea!!!!!!": (0, 1 / 5.168, 4.168 / 5.168, normalize_valence(3.168)),
        "bad??": (1, 0, 0, normalize_valence(-2.36)),
        "bad????": (1, 0, 0, normalize_valence(-2.96)),
    }
    scored_df = with_lexicon_scores(texts(spark, list(cases)), lexicon)
    actual = [
        row[1:] for row in collect_sorted_tuples(scored_df, "review_id", *SCORE_COLUMNS)
    ]
    assert actual == [pytest.approx(scores) for scores in cases.values()]


def test_supports_custom_thresholds_and_input_without_key_column(spark, lexicon):
    reviews_df = texts(spark, ["good", "good", "love love", "so-so"]).select("text")
    scored_df = with_lexicon_scores(reviews_df, lexicon, Thresholds(0.6, -0.01))
    assert [
        label for _, label in collect_sorted_tuples(scored_df, "text", "lexicon_label")
    ] == [
        "neutral",
        "neutral",
        "positive",
        "negative",
    ]
