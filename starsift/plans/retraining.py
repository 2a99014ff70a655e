"""Model lifecycle: train a candidate, compare it with the served model, gate and register it."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import PROMOTION_THRESHOLD
from starsift.functions.numbers import round_aggregate
from starsift.models.base import SentimentModel
from starsift.models.locations import open_model
from starsift.operators.inference import with_predictions, with_probabilities
from starsift.operators.reviews import with_true_label
from starsift.operators.weight_fitting import fit_word_weights
from starsift.plans.scoring import load_default_model
from starsift.sources.files import scratch_folder
from starsift.sources.runs import ModelRegistry, RunLog
from starsift.sources.tables import (
    materialize,
    read_repartitioned,
    save_table,
    temporary_tables,
)


def retrain(
    reviews: DataFrame,
    served_model: SentimentModel,
    registry: ModelRegistry,
    run: RunLog,
    threshold: float = PROMOTION_THRESHOLD,
) -> DataFrame:
    """Train and evaluate a model on rating-derived labels using a 75/25 train/test split.

    The split hashes the cleaned text, so duplicates of a test text cannot leak into training.
    A model whose test accuracy reaches `threshold` becomes the staged version. Returns both models'
    predictions for each rated, scorable review, with their accuracies and the promotion decision.
    """
    spark = reviews.sparkSession
    model_dir = registry.new_folder()
    labelled_df = with_true_label(reviews).filter("true_label IS NOT NULL")
    scored_df = with_predictions(labelled_df, served_model).filter("error IS NULL")
    is_held_out = (F.pmod(F.xxhash64("cleaned_text"), F.lit(4)) == 0).alias("held_out")
    with temporary_tables(spark, "retraining") as save_temp_table:
        split_df = scored_df.select(
            "review_id", "true_label", is_held_out, "prediction", "cleaned_text"
        )
        split_df = save_temp_table(
            split_df.withColumnRenamed("prediction", "old_prediction")
        )
        save_table(fit_word_weights(split_df.filter("NOT held_out")), model_dir)
        candidate_model = open_model(spark, model_dir, registry.name)
        comparison_df = with_probabilities(
            split_df.withColumnRenamed("cleaned_text", "text"), candidate_model
        )
        comparison_df = comparison_df.select(
            *split_df.columns[:-1], F.col("model_label").alias("new_prediction")
        )
        comparison_df = materialize(comparison_df, "retrained")

    correct_flags = (
        F.expr(f"int({prefix}_prediction = true_label)") for prefix in ("old", "new")
    )
    accuracy_df = comparison_df.filter("held_out").agg(
        *(round_aggregate(F.avg(flag), 4) for flag in correct_flags)
    )
    old_accuracy, new_accuracy = (accuracy or 0.0 for accuracy in accuracy_df.first())
    decision = {
        "old_accuracy": old_accuracy,
        "new_accuracy": new_accuracy,
        "registered": new_accuracy >= threshold,
    }
    if decision["registered"]:
        registry.register(model_dir, candidate_model.max_tokens, run.run_id)
    run.save_values("retraining", decision)
    return comparison_df.withColumns(
        {name: F.lit(value) for name, value in decision.items()}
    )


def retrain_served_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Train a model on star ratings, compare it with the served model and stage it if it passes."""
    output = output or scratch_folder(spark, "retraining")
    return retrain(
        read_repartitioned(spark, data_dir, "reviews"),
        model or load_default_model(spark, data_dir),
        ModelRegistry(spark, f"{output}/models", "review-sentiment"),
        RunLog(spark, f"{output}/runs", uuid.uuid4().hex),
    )
