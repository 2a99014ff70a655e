"""Explicit schemas for the tables and messages that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_REVIEW_DETAIL_FIELDS = dict(
    product_id=_STRING,
    user_id=_STRING,
    profile_name=_STRING,
    helpfulness_numerator=_INT,
    helpfulness_denominator=_INT,
    score=_INT,
    review_time=_LONG,
    summary=_STRING,
    text=_STRING,
)

_PREDICTION_FIELDS = dict(
    review_id=_STRING,
    **_REVIEW_DETAIL_FIELDS,
    prediction=_STRING,
    class_id=_INT,
    confidence=_DOUBLE,
    error=_STRING,
    api_latency_ms=_DOUBLE,
    processed_at=_STRING,
    batch_id=_LONG,
)

REVIEWS = _struct(review_id=_LONG, **_REVIEW_DETAIL_FIELDS)

CSV_RECORDS = _struct(row_no=_LONG, csv_record=_STRING)

TOPIC_MESSAGES = _struct(
    msg_offset=_LONG, msg_key=_STRING, msg_value=_STRING, received_at=_TIMESTAMP
)

REVIEW_EVENT = _struct(
    review_id=_STRING, **_REVIEW_DETAIL_FIELDS, event_time=_TIMESTAMP
)

FEATURE_EVENT = _struct(
    user_id=_STRING, feature1=_DOUBLE, feature2=_DOUBLE, label=_DOUBLE
)

# Unique key of a prediction store: the same review in a later batch is a separate prediction.
PREDICTION_KEY = ("review_id", "batch_id")

PREDICTION_FEED = _struct(seq=_LONG, **_PREDICTION_FIELDS)

STORED_PREDICTIONS = _struct(record_id=_LONG, **_PREDICTION_FIELDS)

# Stores written by this library also record the model's input, name and version.
STORE_ROWS = _struct(
    record_id=_LONG,
    **_PREDICTION_FIELDS,
    true_label=_STRING,
    cleaned_text=_STRING,
    model_name=_STRING,
    model_version=_STRING,
)

# A review event after the stream has scored it.
SCORED_EVENTS = _struct(
    id=_LONG,
    msg_offset=_LONG,
    **{**_PREDICTION_FIELDS, "processed_at": _TIMESTAMP},
    event_time=_TIMESTAMP,
    true_label=_STRING,
    cleaned_text=_STRING,
    model_name=_STRING,
    model_version=_STRING,
)

LIVE_PREDICTIONS = _struct(
    id=_LONG,
    batch_id=_LONG,
    review_id=_STRING,
    product_id=_STRING,
    user_id=_STRING,
    score=_INT,
    text=_STRING,
    prediction=_STRING,
    class_id=_INT,
    confidence=_DOUBLE,
    api_latency_ms=_DOUBLE,
    processed_at=_TIMESTAMP,
)

BATCH_METRICS = _struct(
    id=_LONG,
    batch_id=_LONG,
    metric_time=_TIMESTAMP,
    metric_name=_STRING,
    metric_value=_DOUBLE,
    sentiment=_STRING,
)

DAILY_AGGREGATES = _struct(
    processed_day=DateType(),
    product_id=_STRING,
    prediction=_STRING,
    n=_LONG,
    avg_score=_DOUBLE,
    avg_confidence=_DOUBLE,
    avg_latency_ms=_DOUBLE,
)

MODEL_SCORES = _struct(
    review_id=_LONG,
    lex_neg=_DOUBLE,
    lex_neu=_DOUBLE,
    lex_pos=_DOUBLE,
    lex_compound=_DOUBLE,
    model_neg=_DOUBLE,
    model_neu=_DOUBLE,
    model_pos=_DOUBLE,
)

LEXICON = _struct(token=_STRING, kind=_STRING, valence=_DOUBLE)

WORD_FORMS = _struct(form=_STRING, lemma=_STRING, is_stop=BooleanType())

MODEL_WEIGHTS = _struct(
    token=_STRING,
    w_neg=_DOUBLE,
    w_neu=_DOUBLE,
    w_pos=_DOUBLE,
    embedding=ArrayType(FloatType()),
)

TABLES = {
    "reviews": REVIEWS,
    "review_csv": CSV_RECORDS,
    "review_topic": TOPIC_MESSAGES,
    "prediction_feed": PREDICTION_FEED,
    "scored_reviews": STORED_PREDICTIONS,
    "failed_records": STORED_PREDICTIONS,
    "realtime_predictions": LIVE_PREDICTIONS,
    "streaming_metrics": BATCH_METRICS,
    "model_scores": MODEL_SCORES,
    "lexicon": LEXICON,
    "word_forms": WORD_FORMS,
    "model_weights": MODEL_WEIGHTS,
}

# Tables that the scoring stream partitions by day, mapped to the timestamp column it uses.
TIME_COLUMNS = {
    "realtime_predictions": "processed_at",
    "streaming_metrics": "metric_time",
}
