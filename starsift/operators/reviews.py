"""Validate and label reviews and compute their features, without shuffling the full dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import star_label
from starsift.functions.numbers import parse_truncated, parse_integer
from starsift.functions.text import (
    collapse_ascii_space,
    is_ascii_blank,
    strip,
    word_count,
)

FEATURE_COLUMNS = ("n_chars", "n_words", "helpfulness")

_TEXT_COLUMNS = ("summary", "text")


def is_valid() -> Column:
    """Check that a review has a non-null text and score for evaluation. Blank text is allowed."""
    return F.col("text").isNotNull() & F.col("score").isNotNull()


def cast_numeric_columns(records: DataFrame) -> DataFrame:
    """Cast numeric CSV columns. Unparseable values become null; scores are truncated (4.9 to 4)."""
    return records.withColumns(
        {
            "helpfulness_numerator": parse_integer(
                F.col("helpfulness_numerator"), "int"
            ),
            "helpfulness_denominator": parse_integer(
                F.col("helpfulness_denominator"), "int"
            ),
            "score": parse_truncated(F.col("score"), "int"),
            "review_time": parse_integer(F.col("review_time"), "bigint"),
        }
    )


def take_valid_reviews(
    reviews: DataFrame, limit: int | None, order: str = "review_id"
) -> DataFrame:
    """Return the first `limit` valid reviews by a unique column, or all if no limit is set."""
    valid_reviews = reviews.filter(is_valid())
    return valid_reviews.orderBy(order).limit(limit) if limit else valid_reviews


def with_true_label(reviews: DataFrame) -> DataFrame:
    """Add `true_label`, the sentiment derived from the star rating."""
    return reviews.withColumn("true_label", star_label(F.col("score")))


def label(reviews: DataFrame) -> DataFrame:
    """Prepare for evaluation: add `true_label` and strip the text columns, filling nulls with ''."""
    stripped = {name: strip(F.coalesce(name, F.lit(""))) for name in _TEXT_COLUMNS}
    return with_true_label(reviews.withColumns(stripped))


def normalize_reviews(reviews: DataFrame) -> DataFrame:
    """Prepare for streaming: add `true_label`, collapse ASCII whitespace and drop blank reviews."""
    collapsed = {name: collapse_ascii_space(F.col(name)) for name in _TEXT_COLUMNS}
    return with_true_label(
        reviews.filter(~is_ascii_blank(F.col("text"))).withColumns(collapsed)
    )


def with_features(reviews: DataFrame) -> DataFrame:
    """Add `FEATURE_COLUMNS`. Helpfulness is helpful / total votes, treating a total of 0 as 1."""
    votes = F.col("helpfulness_denominator")
    return reviews.withColumns(
        {
            "n_chars": F.length("text"),
            "n_words": word_count(F.col("text")),
            "helpfulness": F.col("helpfulness_numerator")
            / F.when(votes == 0, 1).otherwise(votes),
        }
    )
