"""Dashboard table maintenance: refresh daily history aggregates and compact the live table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import schemas
from starsift.functions.times import parse_time, utc_date
from starsift.operators.bookkeeping import has_failed
from starsift.operators.keys import latest_per_key
from starsift.sources.files import scratch_folder
from starsift.sources.stores import PredictionStore
from starsift.sources.tables import read_table, table_path, temporary_tables
from starsift.sources.versioned_table import VersionedTable, filter_partition_folders
from starsift.streaming.scoring import live_log

_KEY = list(schemas.PREDICTION_KEY)


def upsert_and_refresh_aggregates(
    history: PredictionStore, feed: DataFrame, path: str
) -> DataFrame:
    """Upsert successful feed rows, and recompute the daily aggregates for the affected days.

    The aggregates are committed first. Until the history is also committed, a rerun detects the
    same affected days, so rerunning recovers from a crash between the two commits.
    """
    spark = feed.sparkSession
    agg_table = VersionedTable(
        spark, path, schemas.DAILY_AGGREGATES, F.col("processed_day")
    )
    history_df = _select_aggregation_columns(history.read())
    if agg_table.version().number < 0:
        agg_table.replace([], _aggregate_daily(history_df))

    success_df = feed.filter(~has_failed())
    with temporary_tables(spark, "daily-figures") as materialize:
        latest_df = latest_per_key(
            _select_aggregation_columns(success_df, "seq"), _KEY, "seq"
        ).drop("seq")
        changed_df = materialize(latest_df.subtract(history_df))
        days = agg_table.partitions_of(
            changed_df.unionByName(history_df.join(changed_df, _KEY, "semi"))
        )
        if days:
            unchanged_df = history_df.filter(
                agg_table.partition_name().isin(days)
            ).join(changed_df, _KEY, "anti")
            stale_folders = filter_partition_folders(agg_table.version().folders, days)
            agg_table.replace(
                stale_folders, _aggregate_daily(unchanged_df.unionByName(changed_df))
            )
    history.upsert(success_df.withColumnRenamed("seq", "record_id"))
    return agg_table.read()


def refresh_daily_aggregates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the history, and refresh daily aggregates by product and sentiment."""
    output = output or scratch_folder(spark, "daily-figures")
    history = PredictionStore(spark, table_path(output, "scored_reviews"))
    history.start_from(read_table(spark, data_dir, "scored_reviews"))
    feed = read_table(spark, data_dir, "prediction_feed")
    return upsert_and_refresh_aggregates(
        history, feed, table_path(output, "daily_figures")
    )


def compact_live_table(
    spark: SparkSession, data_dir: str, output: str | None = None, pieces: int = 3
) -> DataFrame:
    """Load the live table into daily partitions, and compact each closed partition.

    The load is split into `pieces` batches so that an interrupted run can resume. Returns each row
    with its partition date, whether that partition is closed, and its data file.
    """
    log = live_log(spark, output or scratch_folder(spark, "live-by-day"))
    df = read_table(spark, data_dir, "realtime_predictions")
    for batch_id in range(pieces):
        log.append(
            "load",
            batch_id,
            partial(df.where, f"pmod(xxhash64(id), {pieces}) = {batch_id}"),
        )
    log.compact()

    compacted_df = log.read().select(
        *df.columns, F.input_file_name().alias("data_file")
    )
    day = utc_date(F.col("processed_at"))
    is_closed = F.coalesce(
        day < F.lit(max(log.days(), default=None)).cast("date"), F.lit(False)
    )
    storage_cols = day.alias("stored_day"), is_closed.alias("closed"), "data_file"
    return compacted_df.select(*df.columns, *storage_cols)


def _select_aggregation_columns(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    day = utc_date(parse_time(F.col("processed_at"))).alias("processed_day")
    value_cols = "product_id", "prediction", "score", "confidence", "api_latency_ms"
    return predictions.select(*_KEY, day, *value_cols, *extra_cols)


def _aggregate_daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("processed_day", "product_id", "prediction").agg(
        F.count("*").alias("n"),
        F.avg("score").alias("avg_score"),
        F.avg("confidence").alias("avg_confidence"),
        F.avg("api_latency_ms").alias("avg_latency_ms"),
    )
