"""Append-only tables partitioned by UTC date: the live table and the batch metrics."""

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.times import utc_date
from starsift.sources.versioned_table import (
    NULL_PARTITION,
    VersionedTable,
    group_by_partition,
    filter_partition_folders,
)


class DailyLog:
    """A date-partitioned table with idempotent appends per writer and partition-pruned reads."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_col: str
    ) -> None:
        self.table = VersionedTable(spark, path, schema, utc_date(F.col(time_col)))
        self._time = time_col

    def append(
        self, writer_id: str, batch_id: int, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Append a writer's next batch, and return its rows as stored.

        A replayed batch is neither recomputed nor appended again, even after compaction.
        """
        table = self.table
        batch_name = f"{writer_id}-{batch_id}"
        folders = table.find(batch_name) or table.write(build_df(), batch_name)
        last_batch_ids = table.version().notes.get("last_pieces", {})
        if batch_id > last_batch_ids.get(writer_id, -1):
            table.commit(folders, last_pieces=last_batch_ids | {writer_id: batch_id})
            table.merge_appends()
        return table.read_folders(folders)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.table.read()

    def days(self) -> list[str]:
        """Return the dates of the non-empty partitions in ascending order."""
        return _list_day_partitions(self.table.version().folders)

    def read_span(self, span: timedelta, end: datetime | None = None) -> DataFrame:
        """Read the full daily partitions that overlap the range from `end - span` to `end`.

        `end` defaults to the latest timestamp in the table.
        """
        folders = self.table.version().folders
        days = _list_day_partitions(folders)
        if days and end is None:
            latest_day_df = self.table.read_folders(
                filter_partition_folders(folders, days[-1:])
            )
            max_epoch_seconds = latest_day_df.agg(
                F.unix_seconds(F.max(self._time))
            ).first()[0]
            end = datetime.fromtimestamp(max_epoch_seconds, UTC)
        days_in_range = {
            day
            for day in days
            if _to_utc_date(end - span) <= date.fromisoformat(day) <= _to_utc_date(end)
        }
        return self.table.read_folders(filter_partition_folders(folders, days_in_range))

    def compact(self) -> list[str]:
        """Compact daily partitions before the latest as needed, and return the compacted days."""
        folders = self.table.version().folders
        folders_by_day = group_by_partition(folders)
        days_to_compact = [
            day
            for day in _list_day_partitions(folders)[:-1]
            if not self.table.is_compact(folders_by_day[day])
        ]
        if folders_to_compact := filter_partition_folders(
            folders, set(days_to_compact)
        ):
            self.table.replace(
                folders_to_compact, self.table.read_folders(folders_to_compact)
            )
        return days_to_compact


def _list_day_partitions(folders: list[str]) -> list[str]:
    return sorted(group_by_partition(folders).keys() - {NULL_PARTITION})


def _to_utc_date(timestamp: datetime) -> date:
    return timestamp.astimezone(UTC).date()
