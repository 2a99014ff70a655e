"""A partitioned Parquet table with atomic commits."""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.sources import files

NULL_PARTITION = "none"

_COMMITS = "_commits"
_ADDED = "added"
_REWRITTEN = "rewritten"
_COMMITS_PER_FOLDER = 1000

# Tiered compaction: appends start at tier 0. Once a partition has this many directories in one
# tier, they are compacted into a single directory in the next tier.
_MERGE_FACTOR = 32
_MAX_TIER = 9


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a `VersionedTable` directory."""
    return files.is_folder(spark, path) and files.exists(spark, f"{path}/{_COMMITS}")


class TableVersion(NamedTuple):
    """A table snapshot: its directories (`<kind>/<write_id>/part=<partition>`) and metadata."""

    number: int
    folders: list[str]
    notes: dict


def group_by_partition(folders: Iterable[str]) -> dict[str, list[str]]:
    """Group data directories by partition value."""
    folders_by_partition = defaultdict(list)
    for folder in folders:
        folders_by_partition[folder.rpartition("=")[2]].append(folder)
    return dict(folders_by_partition)


def filter_partition_folders(
    folders: Iterable[str], partitions: Collection[str]
) -> list[str]:
    """Return the directories that belong to the given partitions."""
    return [folder for folder in folders if folder.rpartition("=")[2] in partitions]


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A single-writer, multi-reader table with snapshot isolation.

    Data is always written to new directories. A small, atomically created commit file then lists
    the directories in the table, so writes are crash-safe and readers see a consistent snapshot.
    Files are never deleted; `unused_folders` lists the directories that can be expired.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: Column | None = None

    def version(self) -> TableVersion:
        """Return the latest committed version, or version -1 if there are no commits."""
        commits_dir = f"{self.path}/{_COMMITS}"
        for bucket in sorted(self._numbers(commits_dir), reverse=True):
            if versions := self._numbers(f"{commits_dir}/{bucket}"):
                commit_json = files.read_text(
                    self.spark, self._commit_file(max(versions))
                )
                return TableVersion(max(versions), **json.loads(commit_json))
        return TableVersion(-1, [], {})

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.read_folders(self.version().folders)

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given data directories, whether or not they are committed."""
        schema = self.schema.toNullable()
        if not folders:
            return self.spark.range(0).select().to(schema).limit(0)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def stream_added(self) -> DataFrame:
        """Stream the rows added by `write`. Rewritten rows are not emitted again."""
        self._create()
        files.make_folder(self.spark, f"{self.path}/{_ADDED}")
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.path}/{_ADDED}")

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of the given rows."""
        return set(rows.agg(F.collect_set(self.partition_name())).first()[0])

    def partition_name(self) -> Column:
        """Return the partition value as a string column, using `NULL_PARTITION` for nulls."""
        return F.coalesce(self.partition.cast("string"), F.lit(NULL_PARTITION))

    def write(self, rows: DataFrame, write_id: str | None = None) -> list[str]:
        """Stage new rows for `commit` and return their directories.

        Pass `write_id` to look them up later with `find`.
        """
        return self._write(
            rows, f"{_ADDED}/{write_id or uuid.uuid4().hex}", rebalance=False
        )

    def find(self, write_id: str) -> list[str]:
        """Return the directories of a previous write, or an empty list if it did not complete."""
        write_dir = f"{_ADDED}/{write_id}"
        return (
            self._folders(write_dir)
            if files.is_complete(self.spark, f"{self.path}/{write_dir}")
            else []
        )

    def commit(
        self, added: Iterable[str], removed: Collection[str] = (), **notes: object
    ) -> None:
        """Atomically add and remove directories and merge `notes` into the commit metadata."""
        snapshot, removed = self.version(), set(removed)
        if not removed <= set(snapshot.folders):
            raise RuntimeError(f"another writer has changed {self.path}")
        folders = [
            folder for folder in snapshot.folders if folder not in removed
        ] + list(added)
        commit_json = json.dumps({"folders": folders, "notes": snapshot.notes | notes})
        files.publish_text(
            self.spark, self._commit_file(snapshot.number + 1), commit_json
        )

    def replace(
        self, folders: Collection[str], rows: DataFrame, tier: int = _MAX_TIER
    ) -> None:
        """Replace directories with `rows`, compacted into as few files as their size allows."""
        self.commit(self.rewrite(rows, tier), folders)

    def rewrite(self, rows: DataFrame, tier: int = _MAX_TIER) -> list[str]:
        """Stage rows, rebalanced so small partitions get one file and large ones many tasks."""
        return self._write(
            rows, f"{_REWRITTEN}/{tier}-{uuid.uuid4().hex}", rebalance=True
        )

    @staticmethod
    def is_compact(folders: list[str]) -> bool:
        """Return whether a partition consists of a single directory produced by `rewrite`."""
        return len(folders) == 1 and folders[0].startswith(_REWRITTEN)

    def merge_appends(self) -> None:
        """Run tiered compaction, which is usually a no-op.

        Keeps the directory count logarithmic in the number of appends.
        """
        for folders in group_by_partition(self.version().folders).values():
            folders_by_tier = defaultdict(list)
            for folder in folders:
                kind, write_id, _ = folder.split("/")
                folders_by_tier[
                    0 if kind == _ADDED else int(write_id.partition("-")[0])
                ].append(folder)
            for tier, tier_folders in folders_by_tier.items():
                if len(tier_folders) >= _MERGE_FACTOR:
                    self.replace(
                        tier_folders, self.read_folders(tier_folders), tier + 1
                    )

    def unused_folders(self) -> list[str]:
        """List write directories that the latest version does not reference.

        They can be expired once no readers are using them.
        """
        referenced_dirs = {
            folder.rpartition("/")[0] for folder in self.version().folders
        }
        return [
            f"{self.path}/{kind}/{write_id}"
            for kind in (_ADDED, _REWRITTEN)
            for write_id in files.list_names(self.spark, f"{self.path}/{kind}")
            if f"{kind}/{write_id}" not in referenced_dirs
        ]

    def _write(self, rows: DataFrame, write_dir: str, rebalance: bool) -> list[str]:
        self._create()
        output_df = rows.to(self.schema).withColumn("part", self.partition_name())
        output_df = output_df.hint("rebalance", "part") if rebalance else output_df
        output_df.write.mode("overwrite").partitionBy("part").parquet(
            f"{self.path}/{write_dir}"
        )
        return self._folders(write_dir)

    def _folders(self, write_dir: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.path}/{write_dir}")
        return [
            f"{write_dir}/{name}" for name in sorted(names) if name.startswith("part=")
        ]

    def _create(self) -> None:
        if not is_versioned(self.spark, self.path):
            if files.list_names(self.spark, self.path):
                raise FileExistsError(
                    f"{self.path} holds something other than a versioned table"
                )
            files.make_folder(self.spark, f"{self.path}/{_COMMITS}")

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/{_COMMITS}/{version // _COMMITS_PER_FOLDER}/{version}"

    def _numbers(self, folder: str) -> list[int]:
        return [
            int(name) for name in files.list_names(self.spark, folder) if name.isdigit()
        ]
