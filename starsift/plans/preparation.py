"""Ingest reviews from files and topics, and prepare them for scoring."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import CLASSES
from starsift.functions.text import clean_for_model
from starsift.operators import events, reviews
from starsift.schemas import REVIEW_EVENT
from starsift.sources.csv_files import parse_review_records, read_review_files
from starsift.sources.files import scratch_folder
from starsift.sources.tables import read_repartitioned, read_table, save_table
from starsift.sources.topics import FolderTopic, Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """A saved snapshot with the counts of records read and dropped during ingestion."""

    snapshot: DataFrame
    records: int
    dropped: int


def ingest(
    spark: SparkSession, source: str, snapshot: str, numbered: bool = False
) -> IngestResult:
    """Ingest review CSV files into a typed snapshot, dropping records missing a text or score."""
    observation = Observation()
    typed_df = reviews.cast_numeric_columns(
        read_review_files(spark, source, numbered)
    ).observe(
        observation,
        F.count("*").alias("records"),
        F.count_if(~reviews.is_valid()).alias("dropped"),
    )
    result = IngestResult(
        save_table(typed_df.filter(reviews.is_valid()), snapshot), **observation.get
    )
    log.info(
        "Dropped %d of the %d records of %s", result.dropped, result.records, source
    )
    return result


def save_labelled(raw_df: DataFrame, path: str) -> DataFrame:
    """Save reviews with their true label and trimmed text fields, and log the count per label."""
    observation = Observation()
    label_counts = [
        F.count_if(F.col("true_label") == label).alias(label) for label in CLASSES
    ]
    unrated_count = F.count_if(F.col("true_label").isNull()).alias("unrated")
    labelled_df = save_table(
        reviews.label(raw_df).observe(observation, *label_counts, unrated_count), path
    )
    log.info("Reviews per label: %s", observation.get)
    return labelled_df


def publish(records_df: DataFrame, topic: Topic, limit: int | None = None) -> None:
    """Publish numbered CSV records that have text as keyed JSON events, up to `limit` if set."""
    topic.publish(events.encode_events(events.build_events(records_df, limit)))


def publish_review_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a batch of raw CSV records to a folder topic and read the events back."""
    topic = FolderTopic(output or scratch_folder(spark, "topic"))
    publish(
        parse_review_records(read_repartitioned(spark, data_dir, "review_csv")), topic
    )
    return events.decode_messages(topic.read(spark), REVIEW_EVENT, keep="msg_key")


def label_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive true labels from star ratings, trim the text fields and save the result."""
    raw_df = read_table(spark, data_dir, "reviews")
    labelled_df = save_labelled(raw_df, output or scratch_folder(spark, "labelled"))
    return labelled_df.select("review_id", "score", "true_label", "summary", "text")


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 valid reviews in file order, for a quick smoke test."""
    sample_df = reviews.take_valid_reviews(read_table(spark, data_dir, "reviews"), 100)
    return sample_df.select("review_id", "product_id", "score", "summary", "text")


def parse_review_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic messages into typed review events, dropping those without an id or a text."""
    return events.parse_events(read_repartitioned(spark, data_dir, "review_topic"))


def topic_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count topic messages per day by validation outcome: scorable or the rejection reason."""
    return events.audit_messages(read_repartitioned(spark, data_dir, "review_topic"))


def normalize_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace, drop empty texts and add the true label, as the streaming job does."""
    normalized_df = reviews.normalize_reviews(
        read_repartitioned(spark, data_dir, "reviews")
    )
    return normalized_df.select("review_id", "summary", "text", "true_label")


def clean_model_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each text to the lowercase words that the served model takes as input."""
    cleaned_text = clean_for_model(F.col("text")).alias("cleaned_text")
    return read_repartitioned(spark, data_dir, "reviews").select(
        "review_id", cleaned_text
    )
