"""JSON-backed evaluation run tracking and a registry of models that passed evaluation."""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.columns import constant_rows
from starsift.sources import files

STAGING, ARCHIVED = "Staging", "Archived"

_FOLDER_NAME_PATTERN = re.compile(r"\w[\w.-]*")
_MODEL_VERSION_SCHEMA = (
    "version int, stage string, run_id string, location string, max_tokens int"
)


@dataclass(frozen=True)
class RunLog:
    """The artifacts of a single run, stored at `<root>/<artifact_name>/run_id=<run_id>`.

    Saving an artifact again overwrites it without affecting other runs. Read
    `<root>/<artifact_name>` to load that artifact across all runs.
    """

    spark: SparkSession
    root: str
    run_id: str

    def __post_init__(self) -> None:
        _validate_name(self.run_id)

    def save(self, artifact_name: str, report_df: DataFrame) -> DataFrame:
        """Save a report and return a DataFrame backed by the saved files."""
        files.safe_overwrite_writer(report_df, self._folder(artifact_name)).format(
            "json"
        ).save()
        return self.read(artifact_name, report_df.schema)

    def save_values(self, artifact_name: str, values: Mapping[str, object]) -> None:
        """Save key-value pairs, such as parameters, as a single JSON object."""
        self.save(artifact_name, constant_rows(self.spark, [dict(values)]))

    def read(
        self, artifact_name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read an artifact from this run."""
        return self.spark.read.json(self._folder(artifact_name), schema)

    def _folder(self, artifact_name: str) -> str:
        return f"{self.root}/{artifact_name}/run_id={self.run_id}"


@dataclass(frozen=True)
class ModelRegistry:
    """A registry of one model's versions, backed by an append-only log."""

    spark: SparkSession
    root: str
    name: str

    def __post_init__(self) -> None:
        _validate_name(self.name)

    def read(self) -> DataFrame:
        """Read all versions, marking all but the latest in each stage as archived."""
        is_latest = F.col("version") == F.max("version").over(
            Window.partitionBy("stage")
        )
        stage = F.when(is_latest, F.col("stage")).otherwise(ARCHIVED)
        return self.spark.read.json(self._log, _MODEL_VERSION_SCHEMA).withColumn(
            "stage", stage
        )

    def register(
        self, location: str, max_tokens: int, run_id: str, stage: str = STAGING
    ) -> int:
        """Register a version and return its number. Idempotent for the same run and location."""
        files.make_folder(self.spark, self._log)
        is_match = (F.col("run_id") == run_id) & (F.col("location") == location)
        matching_version = F.max(F.when(is_match, F.col("version")))
        existing_version, max_version = (
            self.read().agg(matching_version, F.max("version")).first()
        )
        if existing_version:
            return existing_version
        version = (max_version or 0) + 1
        entry = dict(
            version=version,
            stage=stage,
            run_id=run_id,
            location=location,
            max_tokens=max_tokens,
        )
        files.appending(constant_rows(self.spark, [entry])).json(self._log)
        return version

    def in_stage(self, stage: str = STAGING) -> Row:
        """Return the registry entry for the latest version in a stage."""
        if files.exists(self.spark, self._log):
            stage_df = self.read().filter(F.col("stage") == stage)
            if entry := stage_df.orderBy(F.desc("version")).first():
                return entry
        raise LookupError(f"no version of {self.name} is in stage {stage}")

    def new_folder(self) -> str:
        """Return a unique path for a candidate model copy, so no version is ever overwritten."""
        return f"{self.root}/{self.name}/copies/{uuid.uuid4().hex}"

    @property
    def _log(self) -> str:
        return f"{self.root}/{self.name}/versions"


def _validate_name(name: str) -> None:
    if not _FOLDER_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} may hold only letters, digits, '_', '.' and '-'")
