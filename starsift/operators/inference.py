"""Run a model over the `text` column of a batch or streaming DataFrame."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import once
from starsift.functions.labels import CLASSES, FALLBACK, argmax_class, class_name
from starsift.functions.numbers import softmax
from starsift.functions.text import clean_for_model, is_blank
from starsift.models.base import SentimentModel
from starsift.sources.tables import materialize

Scorer = Callable[[DataFrame], DataFrame]
"""Adds predictions to reviews: a partial of `with_predictions` or `with_remote_predictions`."""

PROBABILITY_COLUMNS = ("model_neg", "model_neu", "model_pos")

BLANK_TEXT_ERROR = "the text is missing or blank"


def with_probabilities(reviews: DataFrame, model: SentimentModel) -> DataFrame:
    """Add `PROBABILITY_COLUMNS` and `model_label` from the raw text, for use in evaluation.

    All four columns are null if the text is null or inference fails.
    """
    logits = _logits()
    return (
        model.with_inference(reviews, F.col("text"))
        .withColumns(dict(zip(PROBABILITY_COLUMNS, softmax(logits))))
        .withColumn("model_label", class_name(argmax_class(logits)))
        .drop("inference")
    )


def with_predictions(
    reviews: DataFrame, model: SentimentModel, max_chars: int | None = None
) -> DataFrame:
    """Validate, clean and classify each text, matching the served model.

    Adds `cleaned_text`, `prediction`, `class_id`, `confidence`, `error`, `api_latency_ms`,
    `model_name` and `model_version`. A text that is blank, exceeds `max_chars` or fails inference
    gets the fallback prediction and an error, without affecting other rows.
    """
    text = F.col("text")
    error = F.col("error")
    logits = _logits()
    validation_error = F.when(is_blank(text), BLANK_TEXT_ERROR)
    if max_chars is not None:
        validation_error = validation_error.when(
            F.length(text) > max_chars, f"the text exceeds {max_chars} characters"
        )
    cleaned = reviews.withColumn("error", validation_error).withColumn(
        "cleaned_text", once(F.when(error.isNull(), clean_for_model(text)))
    )
    class_id = argmax_class(logits)
    predictions = model.with_inference(cleaned, F.col("cleaned_text")).withColumns(
        {
            "prediction": class_name(class_id),
            "class_id": class_id,
            "confidence": F.greatest(*softmax(logits)),
            "error": F.coalesce(error, "inference.error"),
            "api_latency_ms": F.col("inference.latency_ms"),
            "model_name": F.lit(model.name),
            "model_version": F.lit(model.version),
        }
    )
    return with_fallback(predictions.drop("inference"))


def with_fallback(predictions: DataFrame) -> DataFrame:
    """Set the fallback prediction and a null latency on rows that have an `error`."""
    has_error = F.col("error").isNotNull()
    fallback = {**FALLBACK, "api_latency_ms": None}
    return predictions.withColumns(
        {
            name: F.when(has_error, value).otherwise(F.col(name))
            for name, value in fallback.items()
        }
    )


def propagate_request_failures(predictions: DataFrame, request_col: str) -> DataFrame:
    """Apply the fallback prediction to every row of a request if any of its rows has an error.

    Adds `request_total` and `request_failed`. Predictions are materialized so inference runs once.
    The per-request aggregates are also materialized, so Spark can broadcast them if they are small
    or else split a skewed request, which it cannot do in a join directly after an aggregation.
    """
    materialized = materialize(predictions, "requests")
    request_stats = materialized.groupBy(F.col(request_col).alias("_request")).agg(
        F.count("*").alias("request_total"), F.min("error").alias("error")
    )
    joined = materialized.drop("error").join(
        materialize(request_stats, "verdicts"),
        F.col(request_col).eqNullSafe(F.col("_request")),
    )
    failed_count = F.when(F.col("error").isNotNull(), F.col("request_total")).otherwise(
        0
    )
    return (
        with_fallback(joined)
        .withColumn("request_failed", failed_count)
        .drop("_request")
    )


def _logits() -> list[Column]:
    return [F.col("inference")[label] for label in CLASSES]
