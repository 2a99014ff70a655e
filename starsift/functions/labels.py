"""Sentiment labels derived from star ratings, lexicon polarities and class scores."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class labels, ordered by class id.
NEGATIVE, NEUTRAL, POSITIVE = CLASSES = ("negative", "neutral", "positive")

# Fallback values for reviews that could not be scored.
UNKNOWN = "unknown"
FALLBACK = {"prediction": UNKNOWN, "class_id": -1, "confidence": 0.0}

STAR_RULE = "negative below 3 stars, neutral at 3, positive above"

# Minimum accuracy required to promote a model.
PROMOTION_THRESHOLD = 0.80


@dataclass(frozen=True)
class Thresholds:
    """Inclusive polarity thresholds for classifying a text as positive or negative."""

    positive: float = 0.05
    negative: float = -0.05

    def __post_init__(self) -> None:
        if self.negative >= self.positive:
            raise ValueError("the negative threshold must lie below the positive one")


def star_label(score: Column) -> Column:
    """Map a star rating to a sentiment label, or null if the rating is null."""
    return (
        F.when(score < 3, NEGATIVE).when(score == 3, NEUTRAL).when(score > 3, POSITIVE)
    )


def is_good_rating(score: Column) -> Column:
    """Return 1 for four or more stars, 0 for fewer, or null if the rating is null."""
    return (score >= 4).cast("int")


def agrees_with_stars(prediction: Column, score: Column) -> Column:
    """Check whether a prediction matches the star label, ignoring case; null if either is null."""
    return F.lower(prediction) == star_label(score)


def polarity_label(compound: Column, thresholds: Thresholds = Thresholds()) -> Column:
    """Map a polarity in [-1, 1] to a sentiment label, or null if the polarity is null."""
    return (
        F.when(compound >= thresholds.positive, POSITIVE)
        .when(compound <= thresholds.negative, NEGATIVE)
        .when(compound.isNotNull(), NEUTRAL)
    )


def argmax_class(scores: Sequence[Column]) -> Column:
    """Return the argmax of three class scores (lowest id on ties), or null if any is null."""
    negative, neutral, positive = scores
    max_score = F.greatest(*scores)
    return F.when(
        negative.isNotNull() & neutral.isNotNull() & positive.isNotNull(),
        F.when(negative == max_score, 0).when(neutral == max_score, 1).otherwise(2),
    )


def class_name(class_id: Column) -> Column:
    """Return the label for a class id, or null if the id is unknown."""
    return F.get(F.lit(list(CLASSES)), class_id)
