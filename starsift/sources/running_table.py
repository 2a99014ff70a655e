"""Merge-on-read sink table for streaming aggregations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.operators.keys import latest_per_key
from starsift.sources import files
from starsift.sources.tables import read_or_empty, save_table

_AS_OF_BATCH_COLUMN = "as_of_batch"


@dataclass(frozen=True, eq=False)
class MergeOnReadTable:
    """A table of the latest row per key, whose write cost scales with batch size, not table size.

    Each batch writes only its changed rows to a separate directory, so writes are crash-safe and
    idempotent. The first batch of each epoch writes a full snapshot. Reads use only the latest
    epoch, so older epochs can be expired.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    batches_per_epoch: int = 100

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changed rows. Expects at most one row per key."""
        epoch, batch_offset = divmod(batch_id, self.batches_per_epoch)
        if (epoch, batch_id) < self._newest():
            raise ValueError(f"{self.path} was written under another checkpoint")
        df = updates_df.withColumn(_AS_OF_BATCH_COLUMN, F.lit(batch_id).cast("long"))
        if epoch and not batch_offset:
            df = latest_per_key(
                self._rows(epoch - 1).unionByName(df), self.key, _AS_OF_BATCH_COLUMN
            )
        save_table(df, self._folder(epoch, batch_id))

    def read(self) -> DataFrame:
        """Read the table as of the latest completed batch."""
        epoch, _ = self._newest()
        return latest_per_key(self._rows(epoch), self.key, _AS_OF_BATCH_COLUMN).select(
            *self.schema.names
        )

    def _rows(self, epoch: int) -> DataFrame:
        paths = [
            self._folder(epoch, batch_id)
            for batch_id in self._numbers(self._folder(epoch))
        ]
        completed_paths = [
            path for path in paths if files.is_complete(self.spark, path)
        ]
        return read_or_empty(
            self.spark,
            StructType([*self.schema]).add(_AS_OF_BATCH_COLUMN, "long"),
            *completed_paths,
        )

    def _newest(self) -> tuple[int, int]:
        """Return the epoch and ID of the latest completed batch, or `(0, -1)` if there is none."""
        for epoch in self._numbers(self.path):
            for batch_id in self._numbers(self._folder(epoch)):
                if files.is_complete(self.spark, self._folder(epoch, batch_id)):
                    return epoch, batch_id
        return 0, -1

    def _numbers(self, path: str) -> list[int]:
        """Return the integer partition values under a directory in descending order."""
        names = files.list_names(self.spark, path)
        return sorted(
            (int(name.partition("=")[2]) for name in names if "=" in name), reverse=True
        )

    def _folder(self, epoch: int, batch_id: int | None = None) -> str:
        return f"{self.path}/epoch={epoch}" + (
            "" if batch_id is None else f"/batch={batch_id}"
        )
