"""Join reviews with their scores. Every join in this module uses a unique join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import FALLBACK
from starsift.operators.keys import latest_per_key

_RESULT_COLUMNS = (*FALLBACK, "error", "api_latency_ms")


def attach_predictions(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """Left join each review to its latest feed result, using the fallback if not `matched`.

    Feed ids are strings and are compared to the review id cast to string, so '07' does not match 7.
    """
    results = feed.select(F.col("review_id").alias("_id"), "seq", *_RESULT_COLUMNS)
    latest_results = latest_per_key(results, ["_id"], "seq").drop("seq")
    is_matched = F.col("_id").isNotNull()
    return (
        reviews.join(
            latest_results, F.col("review_id").cast("string") == F.col("_id"), "left"
        )
        .withColumns(
            {c: F.when(is_matched, F.col(c)).otherwise(v) for c, v in FALLBACK.items()}
        )
        .withColumn("matched", is_matched)
        .drop("_id")
    )


def attach_reviews(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join scores to their reviews, setting `has_review` to false for unmatched rows."""
    joined = scores.join(
        reviews.withColumn("has_review", F.lit(True)), "review_id", "left"
    )
    return joined.fillna({"has_review": False})


def with_stars(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the review's star rating as `score`, dropping rows without a rated review."""
    ratings = reviews.select("review_id", "score").filter(F.col("score").isNotNull())
    return scores.join(ratings, "review_id")
