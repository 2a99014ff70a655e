"""Resolve a model from a location string."""

from pyspark.sql import SparkSession

from starsift import schemas
from starsift.models.base import MAX_TOKENS, SentimentModel
from starsift.models.transformer import TransformerModel
from starsift.models.word_weights import word_weight_model
from starsift.sources.runs import ModelRegistry
from starsift.sources.tables import save_table

_ONNX, _STAGE = "onnx:", "stage:"


def open_model(
    spark: SparkSession,
    location: str,
    name: str | None = None,
    version: str = "unregistered",
    max_tokens: int = MAX_TOKENS,
) -> SentimentModel:
    """Return the model at `location`, which is one of:

    - `onnx:<directory>`: a transformer exported to ONNX
    - `stage:<models directory>/<name>/<stage>`: the registered version currently in that stage
    - any other path: a Parquet table of word weights
    """
    if location.startswith(_STAGE):
        root, name, stage = location.removeprefix(_STAGE).rsplit("/", 2)
        entry = ModelRegistry(spark, root, name).in_stage(stage)
        return open_model(
            spark, entry.location, name, str(entry.version), entry.max_tokens
        )
    name = name or location.rstrip("/").rpartition("/")[2]
    if location.startswith(_ONNX):
        return TransformerModel(location.removeprefix(_ONNX), name, version, max_tokens)
    weights = spark.read.schema(schemas.MODEL_WEIGHTS).parquet(location)
    return word_weight_model(weights, name, version, max_tokens)


def snapshot_model(spark: SparkSession, location: str, snapshot_dir: str) -> str:
    """Return the location of an immutable snapshot of the model.

    A weights table is copied to `snapshot_dir` because retraining may overwrite it. An ONNX export
    is deployed to a dedicated, stable path on the executors, so its location is returned as is.
    """
    if location.startswith(_STAGE):
        raise ValueError(f"{location} is registered already")
    if location.startswith(_ONNX):
        return location
    save_table(spark.read.schema(schemas.MODEL_WEIGHTS).parquet(location), snapshot_dir)
    return snapshot_dir
