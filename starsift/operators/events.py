"""Build, encode and decode review events and topic messages, in batch or streaming queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.columns import once
from starsift.functions.json_objects import decode_object, field_names, drop_json_field
from starsift.functions.numbers import parse_integer
from starsift.functions.text import is_ascii_blank, is_blank, strip
from starsift.functions.times import format_time, utc_date
from starsift.schemas import REVIEW_EVENT

_PROCESSED_AT_FIELD = "processed_at"


def build_events(records: DataFrame, limit: int | None = None) -> DataFrame:
    """Build one event per numbered CSV record with non-blank text, using the current timestamp.

    A missing id falls back to `row_no`. Unparseable vote counts become 0, and other unparseable
    numbers become null. If `limit` is set, only the first `limit` non-blank records are used.
    """
    valid_records = records.filter(~is_blank(F.col("text"))).fillna("")
    if limit:
        valid_records = valid_records.orderBy("row_no").limit(limit)
    review_id = F.coalesce(
        F.nullif("review_id", F.lit("")), F.col("row_no").cast("string")
    )
    return valid_records.select(
        review_id.alias("review_id"),
        "product_id",
        "user_id",
        "profile_name",
        *(
            F.coalesce(parse_integer(F.col(vote_col), "int"), F.lit(0)).alias(vote_col)
            for vote_col in ("helpfulness_numerator", "helpfulness_denominator")
        ),
        parse_integer(F.col("score"), "int").alias("score"),
        parse_integer(F.col("review_time"), "bigint").alias("review_time"),
        strip(F.col("summary")).alias("summary"),
        strip(F.col("text")).alias("text"),
        F.current_timestamp().alias("event_time"),
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize events as JSON messages keyed by `review_id`, including null fields."""
    body = F.to_json(F.struct(*REVIEW_EVENT.names), {"ignoreNullFields": "false"})
    return events.withColumn("event_time", format_time(F.col("event_time"))).select(
        F.col("review_id").alias("msg_key"), body.alias("msg_value")
    )


def decode_messages(
    messages: DataFrame, schema: StructType, keep: str = "msg_offset"
) -> DataFrame:
    """Deserialize messages into the fields of `schema`, passing through the `keep` column.

    All decoded fields are null if a message is not a JSON object.
    """
    return _with_body(messages, schema).select(keep, "_body.*")


def parse_events(messages: DataFrame, keep: str = "msg_offset") -> DataFrame:
    """Return review events with a non-null id and text, passing through the `keep` column."""
    return decode_messages(messages, REVIEW_EVENT, keep).dropna(
        subset=["review_id", "text"]
    )


def with_payload(messages: DataFrame) -> DataFrame:
    """Add the JSON `payload` and its `field_names`, both null if the message is not a JSON object.

    Any top-level `processed_at` field is dropped because the archive has its own. All other
    content is preserved as sent.
    """
    value, names = F.col("msg_value"), F.col("_names")
    rewritten = F.when(
        F.array_contains(names, _PROCESSED_AT_FIELD),
        drop_json_field(value, _PROCESSED_AT_FIELD),
    )
    return (
        messages.withColumn("_names", once(field_names(value)))
        .withColumn(
            "payload", F.when(names.isNotNull(), F.coalesce(rewritten, strip(value)))
        )
        .withColumn(
            "field_names", F.array_join(F.array_remove(names, _PROCESSED_AT_FIELD), ",")
        )
        .drop("_names")
    )


def audit_messages(messages: DataFrame) -> DataFrame:
    """Return the message count and first offset per day and scoring stream validation outcome."""
    required_schema = StructType([REVIEW_EVENT["review_id"], REVIEW_EVENT["text"]])
    body = F.col("_body")
    outcome = (
        F.when(body.isNull(), "not_object")
        .when(body["review_id"].isNull(), "no_review_id")
        .when(body["text"].isNull(), "no_text")
        .when(is_ascii_blank(body["text"]), "empty_text")
        .when(is_blank(body["text"]), "blank_text")
        .otherwise("scorable")
    )
    return (
        _with_body(messages, required_schema)
        .groupBy(
            utc_date(F.col("received_at")).alias("received_day"),
            outcome.alias("outcome"),
        )
        .agg(F.count("*").alias("n"), F.min("msg_offset").alias("first_offset"))
    )


def _with_body(messages: DataFrame, schema: StructType) -> DataFrame:
    return messages.withColumn("_body", once(decode_object(F.col("msg_value"), schema)))
