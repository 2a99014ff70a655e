"""Language identification: logistic regression on TF-IDF weights of character n-grams.

Document frequencies are computed over all labelled texts, and texts are scored without truncation.
Only the classifier is fitted on a sample. N-grams are hashed into `N_FEATURES` buckets, which
bounds the size of the count vectors and the model regardless of corpus size.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import once
from starsift.llm.frames import map_rows, map_values, utf8
from starsift.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from starsift.sources.tables import collect_if_small

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_FEATURE_BITS = 18
N_FEATURES = 1 << _FEATURE_BITS
_LONGEST_NGRAM = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_PER_STEP = 1 << 18
_ASCII_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)

# Augment each sampled text with excerpts of these word counts. Full texts are too easy to
# classify to train the model for short inputs or to calibrate its confidence.
_EXCERPT_WORDS = (1, 2, 4, 12)

# Every tenth sampled text per language is held out to calibrate the scores.
_CALIBRATION_STEP = 10


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted classifier. `rows` maps a feature to its row of `weights`; row 0 is all zeros."""

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, data: bytes) -> tuple[str, float]:
        """Return the most likely language of a UTF-8 text and its probability.

        Ties are broken by the order of `languages`.
        """
        text = _words(data)
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features, values = _tfidf(text, self.idf)
        logits = values @ self.weights.take(self.rows[features], axis=0)
        probabilities = softmax(logits.astype(np.float64) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train(
    docs: DataFrame, max_examples: int = 3000, learner: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a model on rows with non-null `text` and `lang`, including duplicate rows.

    A single task fits the classifier on at most `max_examples` texts, roughly balanced across
    languages. With no labelled texts, the model always predicts `UNDETERMINED`.
    """
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    labelled = labelled.select("lang", utf8("text").alias("data"))
    lang_counts = collect_if_small(labelled.groupBy("lang").count(), MAX_LANGUAGES)
    if lang_counts is None:
        raise ValueError(f"more than {MAX_LANGUAGES} different values of lang")
    lang_counts = dict(zip(*lang_counts.to_pydict().values()))
    languages = tuple(sorted(lang_counts))
    idf = _idf(labelled.select("data"), sum(lang_counts.values()))
    feature_to_row = np.zeros(N_FEATURES, np.int32)
    if not languages:
        return LanguageModel(
            languages, idf, feature_to_row, np.zeros((1, 0), np.float32)
        )

    def fit_sample(sample: Iterator[tuple]) -> Iterator[tuple]:
        weights, temperature = _fit(sample, languages, idf, learner)
        (active_features,) = weights.any(axis=1).nonzero()
        yield active_features, weights[active_features].ravel(), temperature

    sample = (
        _sample_training_examples(labelled, lang_counts, max_examples)
        .repartition(1)
        .sortWithinPartitions("lot")
    )
    schema = "features array<long>, weights array<float>, temperature double"
    (features,), (weights,), (temperature,) = (
        map_rows(sample, fit_sample, schema).toArrow().columns
    )
    feature_to_row[features.values.to_numpy()] = np.arange(len(features)) + 1
    weights = np.insert(
        weights.values.to_numpy().reshape(-1, len(languages)), 0, 0, axis=0
    )
    return LanguageModel(languages, idf, feature_to_row, weights, temperature.as_py())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each `text`, returning `doc_id`, `lang_pred` and `score` (calibrated probability).

    Texts that are null or contain no letters get `und` with score 0. Null ids and duplicate rows
    are preserved. Empty input returns an empty DataFrame.
    """
    predictions = docs.select(
        "doc_id", once(_predict_language(docs, model)).alias("guess")
    )
    return predictions.select("doc_id", "guess.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop rows whose language is undetermined or scores below `min_score`, keeping all columns."""
    predictions = docs.select(
        F.struct("*").alias("row"), once(_predict_language(docs, model)).alias("guess")
    )
    is_identified = (F.col("guess.lang_pred") != UNDETERMINED) & (
        F.col("guess.score") >= min_score
    )
    return predictions.filter(is_identified).select("row.*")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict_language(data: bytes) -> tuple[str, float]:
        return LanguageModel(**broadcast_model.value).predict(data)

    return map_values(
        utf8("text"), predict_language, "struct<lang_pred: string, score: double>"
    )


def _idf(texts: DataFrame, n_texts: int) -> np.ndarray:
    """Compute smoothed inverse document frequencies, pre-aggregating counts before the shuffle."""

    def count_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(N_FEATURES, np.int64)
        for (data,) in rows:
            counts[_ngram_counts(_words(data))[0]] += 1
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_rows(
        texts, count_documents, "feature array<long>, n array<long>"
    )
    feature_counts = partial_counts.select(F.inline(F.arrays_zip("feature", "n")))
    totals = feature_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(N_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (np.log((1 + n_texts) / (1 + frequencies)) + 1).astype(np.float32)


def _sample_training_examples(
    labelled: DataFrame, lang_counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` rows deterministically, regardless of input order.

    The sampling key, returned as `lot`, is hashed from the text and language, so duplicates count
    once. Keys are scaled by the language's row count to balance the sample, and the rows with the
    smallest keys are kept.
    """
    lang_count = F.create_map(
        *(F.lit(item) for pair in lang_counts.items() for item in pair)
    )[F.col("lang")]
    keyed = labelled.withColumn(
        "lot", (F.xxhash64("data", "lang") / 2.0**64 + 0.5) * lang_count
    )
    smallest_keys = keyed.select("lot").distinct().orderBy("lot").limit(max_examples)
    sampled = keyed.filter(F.col("lot") <= smallest_keys.agg(F.max("lot")).first()[0])
    return sampled.dropDuplicates(["lot"])


def _fit(
    sample: Iterator[tuple], languages: tuple[str, ...], idf: np.ndarray, learner: Ftrl
) -> tuple[np.ndarray, float]:
    """Fit the classifier weights, then calibrate the temperature on held-out texts."""
    training_set = []
    calibration_set = []
    lang_counts = Counter()
    for lang, data, sample_key in sample:
        text = _words(data)
        words, rng = text.split(), Random(sample_key)
        starts = {
            n: rng.randrange(len(words) - n) for n in _EXCERPT_WORDS if n < len(words)
        }
        excerpts = [" ".join(words[start : start + n]) for n, start in starts.items()]
        lang_counts[lang] += 1
        examples = (
            training_set if lang_counts[lang] % _CALIBRATION_STEP else calibration_set
        )
        examples += (
            Example(*_tfidf(t, idf), languages.index(lang)) for t in [text, *excerpts]
        )

    weights = learner.fit(training_set, N_FEATURES, len(languages))
    logits = [example.values @ weights[example.features] for example in calibration_set]
    return weights, fit_temperature(
        logits, [example.label for example in calibration_set]
    )


def _words(data: bytes) -> str:
    """Lowercase the text and collapse ASCII digits, punctuation and whitespace to single spaces."""
    return (
        b" ".join(data.translate(_ASCII_LETTERS_ONLY).split())
        .decode(errors="replace")
        .lower()
    )


def _tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and L2-normalized TF-IDF weights, using sublinear term frequency."""
    features, counts = _ngram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.sqrt(values @ values)


def _ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of the space-padded text and their counts."""
    padded = f" {text} "
    if len(padded) <= _CHARACTERS_PER_STEP:
        return np.unique(_ngrams(padded, 0), return_counts=True)
    chunk_starts = range(0, len(padded), _CHARACTERS_PER_STEP)
    counts = sum(
        np.bincount(_ngrams(padded, start), minlength=N_FEATURES)
        for start in chunk_starts
    )
    return np.flatnonzero(counts).astype(np.int32), counts[counts > 0]


def _ngrams(text: str, start: int) -> np.ndarray:
    """Return feature indices for the n-grams that begin in the chunk at offset `start`."""
    chunk = text[start : start + _CHARACTERS_PER_STEP + _LONGEST_NGRAM - 1]
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    hashes = [code_points * _HASH_MULTIPLIER]
    for shift in range(1, _LONGEST_NGRAM):
        hashes.append((hashes[-1][:-1] + code_points[shift:]) * _HASH_MULTIPLIER)
    chunk_hashes = np.concatenate(
        [ngram_hashes[:_CHARACTERS_PER_STEP] for ngram_hashes in hashes]
    )
    return (chunk_hashes >> (32 - _FEATURE_BITS)).view(np.int32)
