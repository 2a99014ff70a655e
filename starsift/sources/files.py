"""Hadoop file system utilities and shared scratch directory management."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SPARK_OUTPUT_GLOB = "{part-*,_SUCCESS,_temporary,.*.crc}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has made {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
    statuses = fs.listStatus(hadoop_path)
    paths = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return [path.rpartition("/")[2] for path in listing.splitlines()]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains Spark's `_SUCCESS` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def row_groups(spark: SparkSession, path: str) -> int:
    """Return the row group count from a Parquet footer, which limits read parallelism."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    reader = _jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    return len(reader.readFooter(fs.getConf(), hadoop_path).getBlocks())


def safe_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer whose `save()` overwrites only previous Spark output in the directory.

    Raises `FileExistsError` if it has other content, to prevent data loss from a mistyped path.
    """
    fs, hadoop_path = _get_filesystem_and_path(df.sparkSession, folder)
    if fs.exists(hadoop_path):
        spark_outputs = (
            fs.globStatus(hadoop_path.suffix(f"/{_SPARK_OUTPUT_GLOB}")) or []
        )
        if len(spark_outputs) != len(fs.listStatus(hadoop_path)):
            raise FileExistsError(
                f"{folder} holds something other than an earlier output"
            )
    return df.write.mode("overwrite").option("path", folder)


def appending(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer with an isolated staging directory.

    Appends share a staging directory by default, so a later job would also commit files left by a
    failed one. A unique attempt ID prevents this.
    """
    attempt_id = uuid.uuid4().int % 2**31
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused path that every executor can reach, in `spark.checkpoint.dir`.

    Results may still read from it, so it lives on in a folder named after the application.
    """
    root = _scratch_root(spark).rstrip("/")
    return f"{root}/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it recursively on exit."""
    temp_dir = scratch_folder(spark, label)
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="starsift-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _jvm_class(spark: SparkSession, name: str):
    """Resolve a fully qualified JVM class in one Py4J call instead of one per name segment."""
    return getattr(spark._jvm, name)
