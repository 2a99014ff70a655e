"""Compare sentiment scores across star ratings, scorers and products."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import explode_rows
from starsift.functions.labels import CLASSES, NEGATIVE, POSITIVE, UNKNOWN, star_label
from starsift.functions.numbers import equal_width_bin
from starsift.operators.inference import PROBABILITY_COLUMNS
from starsift.operators.lexicon import SCORE_COLUMNS

_SHARE_COLUMNS = ("lex_neg", "lex_neu", "lex_pos", *PROBABILITY_COLUMNS)


def label_distribution_by_rating(scored: DataFrame, label_col: str) -> DataFrame:
    """Compute the count `n` of each label per `score`, and its `share` of that score's rows."""
    counts = scored.groupBy("score", label_col).agg(F.count("*").alias("n"))
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("score"))
    )


def polarity_by_rating(scored: DataFrame) -> DataFrame:
    """Compute the count, mean and standard error of each lexicon `measure` per `score`."""
    return scored.groupBy("score").agg(
        explode_rows(
            {
                "measure": name,
                "n": F.count(name),
                "mean": F.avg(name),
                "std_error": F.try_divide(F.stddev_samp(name), F.sqrt(F.count(name))),
            }
            for name in SCORE_COLUMNS
        )
    )


def compute_pairwise_histograms(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Compute a 2D histogram per rating for each pair of the six class scores, for a pair plot.

    Reviews are pre-aggregated by all six bins, so only the counts are exploded into pairs.
    """
    binned = [
        equal_width_bin(F.col(name), bins, 0.0, 1.0).alias(name)
        for name in _SHARE_COLUMNS
    ]
    measure_pairs = explode_rows(
        {"measure_x": x, "measure_y": y, "x_bin": F.col(x), "y_bin": F.col(y)}
        for x, y in combinations(_SHARE_COLUMNS, 2)
    )
    return (
        scored.groupBy("score", *binned)
        .count()
        .select("score", "count", measure_pairs)
        .dropna(subset=["x_bin", "y_bin"])
        .groupBy("measure_x", "measure_y", "score", "x_bin", "y_bin")
        .agg(F.sum("count").alias("n"))
    )


def contradictions(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each scorer's most positive one-star and most negative five-star review, with text.

    Ties are broken by lowest id. The four selected rows are broadcast to avoid shuffling the text.
    """
    kinds = [("positive_one_star", 1, "pos"), ("negative_five_star", 5, "neg")]
    candidates = explode_rows(
        {
            "scorer": scorer,
            "kind": kind,
            "strength": F.when(F.col("score") == rating, F.col(f"{prefix}_{polarity}")),
        }
        for scorer, prefix in (("lexicon", "lex"), ("model", "model"))
        for kind, rating, polarity in kinds
    )
    # Bitwise NOT reverses the sort order of the ids without risk of overflow.
    sort_key = F.struct("strength", F.bitwise_not("review_id"))
    top_reviews = (
        scored.filter(F.col("score").isin(1, 5))
        .select("review_id", candidates)
        .filter(F.col("strength").isNotNull())
        .groupBy("scorer", "kind")
        .agg(
            F.max_by("review_id", sort_key).alias("review_id"),
            F.max("strength").alias("strength"),
        )
    )
    with_text = reviews.select("review_id", "text").join(
        F.broadcast(top_reviews), "review_id"
    )
    return with_text.select("scorer", "kind", "review_id", "strength", "text")


def build_product_scorecard(predictions: DataFrame) -> DataFrame:
    """Compute each product's mean rating and its review, user, label and contradiction counts."""
    prediction = F.col("prediction")
    true_label = star_label(F.col("score"))
    contradicts_rating = ((prediction == POSITIVE) & (true_label == NEGATIVE)) | (
        (prediction == NEGATIVE) & (true_label == POSITIVE)
    )
    return predictions.groupBy("product_id").agg(
        F.count("*").alias("n_reviews"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("score").alias("avg_score"),
        *(
            F.count_if(prediction == label).alias(f"n_{label}")
            for label in (*CLASSES, UNKNOWN)
        ),
        F.count_if(contradicts_rating).alias("contradictions"),
    )
