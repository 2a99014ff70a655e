"""Score the corpus with the lexicon and with the model."""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import STAR_RULE, Thresholds
from starsift.functions.text import is_ascii_blank
from starsift.models.base import SentimentModel
from starsift.models.word_weights import word_weight_model
from starsift.operators import score_analysis
from starsift.operators.inference import (
    PROBABILITY_COLUMNS,
    with_predictions,
    with_probabilities,
)
from starsift.operators.lexicon import (
    SCORE_COLUMNS,
    find_missing_lexicon_words,
    with_lexicon_scores,
    word_valences,
)
from starsift.operators.reviews import is_valid, with_true_label
from starsift.sources.files import scratch_folder
from starsift.sources.runs import RunLog
from starsift.sources.tables import read_repartitioned, read_table, save_table


def load_default_model(spark: SparkSession, data_dir: str) -> SentimentModel:
    """Load the model from the `model_weights` table, used by jobs when no model is provided."""
    return word_weight_model(read_table(spark, data_dir, "model_weights"))


def score_and_save(
    labelled_df: DataFrame,
    lexicon: DataFrame,
    model: SentimentModel,
    path: str,
    run: RunLog,
    thresholds: Thresholds = Thresholds(),
    **extra_params: object,
) -> DataFrame:
    """Apply both scorers in a single pass, save the results and log the run parameters."""
    scored_df = with_probabilities(
        with_lexicon_scores(labelled_df, lexicon, thresholds), model
    )
    observation = Observation()
    saved_df = save_table(
        scored_df.observe(observation, F.count("*").alias("rows")), path
    )
    model_params = {
        "model_name": model.name,
        "model_version": model.version,
        "max_tokens": model.max_tokens,
        **extra_params,
    }
    run.save_values(
        "parameters",
        build_run_parameters(observation.get["rows"], thresholds) | model_params,
    )
    return saved_df


def build_run_parameters(row_count: int, thresholds: Thresholds) -> dict[str, object]:
    """Return the parameters needed to compare metrics across runs."""
    return {
        "row_count": row_count,
        "positive_threshold": thresholds.positive,
        "negative_threshold": thresholds.negative,
        "label_mapping": STAR_RULE,
    }


def lexicon_word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's sentiment words and contextual valences to explain its lexicon score."""
    reviews_df = read_repartitioned(spark, data_dir, "reviews")
    return word_valences(reviews_df, read_table(spark, data_dir, "lexicon"))


def lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon's three sentiment proportions, compound polarity and label per review."""
    reviews_df = read_repartitioned(spark, data_dir, "reviews")
    scored_df = with_lexicon_scores(reviews_df, read_table(spark, data_dir, "lexicon"))
    return scored_df.select("review_id", *SCORE_COLUMNS, "lexicon_label")


def lexicon_sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of lexicon labels for each star rating."""
    reviews_df = read_repartitioned(spark, data_dir, "reviews").filter(
        ~is_ascii_blank(F.col("text"))
    )
    scored_df = with_lexicon_scores(reviews_df, read_table(spark, data_dir, "lexicon"))
    return score_analysis.label_distribution_by_rating(scored_df, "lexicon_label")


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 out-of-lexicon words most strongly associated with high or low ratings."""
    reviews_df = read_repartitioned(spark, data_dir, "reviews")
    return find_missing_lexicon_words(
        reviews_df, read_table(spark, data_dir, "lexicon"), 100
    )


def model_probabilities(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Return the model's three class probabilities and label for each review's raw text."""
    reviews_df = read_repartitioned(spark, data_dir, "reviews")
    scored_df = with_probabilities(
        reviews_df, model or load_default_model(spark, data_dir)
    )
    return scored_df.select("review_id", *PROBABILITY_COLUMNS, "model_label")


def score_reviews(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Validate, clean and classify each text as at serving time, and add the lexicon polarity.

    The model name and version are stored in the `prediction` column's metadata.
    """
    model = model or load_default_model(spark, data_dir)
    reviews_df = read_repartitioned(spark, data_dir, "reviews")
    lexicon_scored_df = with_lexicon_scores(
        reviews_df, read_table(spark, data_dir, "lexicon")
    )
    has_error = F.col("error").isNotNull()
    model_metadata = {"model_name": model.name, "model_version": model.version}
    return with_predictions(lexicon_scored_df, model).select(
        "review_id",
        "cleaned_text",
        F.col("prediction").alias("prediction", metadata=model_metadata),
        "class_id",
        "confidence",
        F.when(~has_error, F.col("lex_compound")).alias("lex_compound"),
        has_error.alias("failed"),
    )


def score_with_both_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Add lexicon and model scores and labels to each valid review, and save the result."""
    output = output or scratch_folder(spark, "scoring")
    scored_df = score_and_save(
        with_true_label(
            read_repartitioned(spark, data_dir, "reviews").filter(is_valid())
        ),
        read_table(spark, data_dir, "lexicon"),
        model or load_default_model(spark, data_dir),
        f"{output}/scored",
        RunLog(spark, f"{output}/runs", uuid.uuid4().hex),
    )
    all_score_columns = (*SCORE_COLUMNS, *PROBABILITY_COLUMNS)
    return scored_df.select(
        "review_id",
        "score",
        "true_label",
        *all_score_columns,
        "lexicon_label",
        "model_label",
    )


def product_sentiment_scorecard(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Score the corpus and aggregate by product, counting predictions that contradict ratings."""
    reviews_df = read_repartitioned(spark, data_dir, "reviews").filter(
        F.col("product_id").isNotNull()
    )
    predictions_df = with_predictions(
        reviews_df, model or load_default_model(spark, data_dir)
    )
    return score_analysis.build_product_scorecard(predictions_df)
