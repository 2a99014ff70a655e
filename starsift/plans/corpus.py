"""Exploratory analysis of the review corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import exploration
from starsift.operators.distributions import histogram
from starsift.operators.reviews import FEATURE_COLUMNS, with_features
from starsift.sources.tables import read_repartitioned, read_table


def ratings_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rating and sentiment distributions, yearly volume and rating, and length by rating."""
    return exploration.ratings_overview(read_table(spark, data_dir, "reviews"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and completeness of the reviews table."""
    return exploration.column_profile(read_table(spark, data_dir, "reviews"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of each numeric column."""
    return exploration.numeric_summary(read_table(spark, data_dir, "reviews"))


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, word count and helpfulness of each review."""
    reviews = read_repartitioned(spark, data_dir, "reviews")
    return with_features(reviews).select("review_id", *FEATURE_COLUMNS)


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of length, word count and helpfulness per true label."""
    return exploration.feature_quartiles(read_repartitioned(spark, data_dir, "reviews"))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of review length with 30 equal-width bins between the min and max."""
    reviews = read_table(spark, data_dir, "reviews")
    length_counts = reviews.groupBy(F.length("text").alias("length")).count()
    return histogram(length_counts, "length", 30, weight="count")


def word_count_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of word count per true label."""
    return exploration.word_count_boxes(read_repartitioned(spark, data_dir, "reviews"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between star rating, helpfulness, length and word count."""
    return exploration.feature_correlations(
        read_repartitioned(spark, data_dir, "reviews")
    )


def summary_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent terms in review summaries, with weights for a word cloud."""
    reviews = read_table(spark, data_dir, "reviews")
    return exploration.summary_terms(
        reviews, read_table(spark, data_dir, "word_forms"), 200
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed products."""
    return exploration.top_products(read_table(spark, data_dir, "reviews"), 10)
