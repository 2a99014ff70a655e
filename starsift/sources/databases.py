"""Tables in external databases, for dashboards and tools that cannot read Parquet.

The session requires the matching connector: a JDBC driver jar or the MongoDB Spark connector.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class SqlDatabase:
    """A database accessed over JDBC, with at most `connections` concurrent connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self, spark: SparkSession, table: str, id_column: str = "id") -> DataFrame:
        """Read a table in parallel, range-partitioned on an integer column."""
        bounds_query = f"(SELECT min({id_column}) AS low, max({id_column}) AS high FROM {table}) AS span"
        properties = dict(self.properties)
        min_id, max_id = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        partition_args = id_column, min_id or 0, max_id or 0, self.connections
        return spark.read.jdbc(self.url, table, *partition_args, properties=properties)

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows with at-least-once semantics: a retry or replay may write duplicates."""
        properties = {**self.properties, "numPartitions": str(self.connections)}
        df.write.jdbc(self.url, table, "append", properties)


@dataclass(frozen=True)
class MongoDatabase:
    """A MongoDB database, named in the path of its connection URI."""

    uri: str = field(repr=False)

    def read(
        self, spark: SparkSession, collection: str, schema: StructType
    ) -> DataFrame:
        """Read a collection with an explicit schema."""
        return spark.read.load(
            format="mongodb", schema=schema, **self._options(collection)
        )

    def upsert(self, df: DataFrame, collection: str, key_cols: Sequence[str]) -> None:
        """Upsert rows, replacing any existing document with the same key."""
        upsert_options = {
            "operationType": "replace",
            "upsertDocument": "true",
            "idFieldList": ",".join(key_cols),
        }
        df.write.save(
            format="mongodb",
            mode="append",
            **self._options(collection),
            **upsert_options,
        )

    def _options(self, collection: str) -> dict[str, str]:
        return {"connection.uri": self.uri, "collection": collection}
