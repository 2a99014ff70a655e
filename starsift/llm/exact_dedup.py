"""Exact deduplication of documents using a stateful streaming query.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. State is stored in RocksDB and never expires. For each digest it holds the first document's
id and locator (file path and row index), but not its text. When another document has the same
digest, both texts are fetched and compared in full, so hash collisions cannot affect the result.
Only built-in Spark functions are used.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.llm.frames import (
    WHITE_SPACE,
    Save,
    deduplicate_by_id,
    saved_steps,
    exclude_ids,
)
from starsift.operators.keys import join_in_lanes, with_group_aggregates, with_salt
from starsift.session import ROCKSDB_STATE_STORE_CONF, changed_settings
from starsift.sources import files
from starsift.sources.tables import materialize, read_or_empty, save_table
from starsift.streaming.running import build_checkpointed_writer

_DOCUMENT_SCHEMA = "doc_id long, text string"
_DEDUP_RESULT_SCHEMA = "doc_id long, locator struct<file: string, row: long>, digest string, variant string"
_TEXT_SCHEMA = (
    "locator struct<file: string, row: long>, text string, pair long, is_first boolean"
)

# By default, the file source skips new files whose timestamp is more than a week old.
_MAX_FILE_AGE = "36500d"

# Maximum text lookups per pass. This bounds the broadcast size regardless of corpus size.
_REQUESTS_PER_PASS = 400_000

# By default, each state partition has its own caches and write buffers, and preallocates megabytes
# of disk space even when nearly empty.
_STATE_SETTINGS = {
    **ROCKSDB_STATE_STORE_CONF,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. Null becomes an empty string."""
    # The pattern skips single spaces to avoid one replacement per word.
    pattern = rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))"
    return F.regexp_replace(F.coalesce(text, F.lit("")), pattern, " ")


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return F.sha2(text, 256)


@dataclass(frozen=True)
class DedupStream:
    """Incrementally deduplicate a Parquet table of `doc_id` and `text` as files are appended.

    `folder` stores the streaming state and the per-document results. A restart processes only new
    files. Files in `source` must not be removed, because the state references their rows.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256
    files_per_batch: int = 10_000

    def start(self, follow: bool = False) -> StreamingQuery:
        """Start the query. It stops after processing all new files unless `follow` is set."""
        # The file source can read a single file only if its path is a glob pattern.
        parent, _, name = self.source.rstrip("/").rpartition("/")
        reader = self.spark.readStream.schema(_DOCUMENT_SCHEMA)
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        docs = reader.parquet(f"{parent or '.'}/{{{name}}}")
        new_docs = docs.filter("doc_id IS NOT NULL").select(
            self.digest(normalise_whitespace(F.col("text"))).alias("digest"),
            "doc_id",
            _row_locator(),
        )
        # The batch timestamp is the first sort field, so a state entry never changes once created.
        state_entry = F.struct(
            F.current_timestamp().alias("seen_at"), "doc_id", "locator"
        )
        by_digest = new_docs.withColumn("entry", state_entry).groupBy("digest")
        state = by_digest.agg(F.min("entry").alias("first"))
        combined = new_docs.unionByName(state, allowMissingColumns=True)
        writer = build_checkpointed_writer(
            combined, f"{self.folder}/state", follow
        ).outputMode("update")
        with changed_settings(self.spark, _STATE_SETTINGS):
            return writer.foreachBatch(self._judge_batch).start()

    def groups(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for all processed rows.

        Each duplicate group keeps the row with the smallest id, regardless of its batch. Null text
        is treated as empty, and rows with a null id are dropped. Identical rows all count towards
        the group size, but only one is kept. The result is empty if no rows have been read.
        """
        results_path = f"{self.folder}/verdicts"
        results = read_or_empty(
            self.spark, StructType.fromDDL(_DEDUP_RESULT_SCHEMA), results_path
        )
        row_key = F.struct("doc_id", "locator")
        aggs = F.min(row_key).alias("keeper"), F.count("*").alias("group_size")
        # A unique text is its own canonical row, so its aggregates need not be joined back.
        has_duplicates = F.col("group_size") > 1
        grouped = with_group_aggregates(
            results,
            ["digest", "variant"],
            *aggs,
            salt="locator",
            having=has_duplicates,
            how="left",
        )
        canonical_key = F.coalesce("keeper", row_key)
        return grouped.select(
            "doc_id",
            canonical_key["doc_id"].alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (row_key == canonical_key).alias("kept"),
            "digest",
        )

    def _judge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a deduplication result for each document in the batch. Replays are idempotent.

        `variant` is empty if the text equals the first one seen with its digest. On a hash
        collision it holds the text.
        """
        with (
            saved_steps(self.spark, "exact-dedup") as save,
            files.temporary_folder(self.spark, "arrivals") as staging_dir,
        ):
            save_table(batch_df, staging_dir)
            # AQE is disabled in a stateful stream's session, so re-read in the main session.
            staged = self.spark.read.schema(batch_df.schema).parquet(staging_dir)
            new_docs = staged.filter("first IS NULL AND digest IS NOT NULL").drop(
                "first"
            )
            state = staged.filter("first IS NOT NULL").selectExpr(
                "digest", "first.locator AS first"
            )
            candidates = self._with_first_locator(new_docs, state, save)
            results = new_docs.join(
                self._differing(candidates, save), "locator", "left"
            )
            save_table(
                results.fillna({"variant": ""}),
                f"{self.folder}/verdicts/batch={batch_id}",
            )

    def _with_first_locator(
        self, new_docs: DataFrame, state: DataFrame, save: Save
    ) -> DataFrame:
        """Pair each new document that repeats a digest with the first occurrence's locator."""
        # First occurrences have nothing to be compared with, so exclude them.
        candidates = save(
            new_docs.join(state.selectExpr("first AS locator"), "locator", "left_anti")
        )
        matched = join_in_lanes(candidates, state, ["digest"], salt="locator")
        return save(matched.select("locator", "first"))

    def _differing(self, candidates: DataFrame, save: Save) -> DataFrame:
        """Find hash collisions: candidates whose text differs from the first occurrence's.

        Only the texts being compared are shuffled.
        """
        salted = with_salt(candidates, "locator").withColumn(
            "pair", _short_key("first", "_lane")
        )
        candidate_lookups = salted.selectExpr("locator", "pair", "false AS is_first")
        first_lookups = salted.selectExpr(
            "first AS locator", "pair", "true AS is_first"
        ).distinct()
        # Sort by file so that each pass can skip other passes' lookups using Parquet statistics.
        lookups = save(
            candidate_lookups.unionByName(first_lookups).sortWithinPartitions(
                "locator.file"
            )
        )

        with files.temporary_folder(self.spark, "texts") as temp_dir:
            texts = self._fetch_texts(lookups, temp_dir)
            first_texts = texts.filter("is_first").selectExpr(
                "pair", "locator AS first", "text AS first_text"
            )
            # Force a sort-merge join: duplicates compress so well that Spark may broadcast them.
            pairs = texts.filter("NOT is_first").join(first_texts.hint("merge"), "pair")
            text = F.col("text")
            first_text = F.col("first_text")
            text_differs = (text != first_text) & (
                normalise_whitespace(text) != normalise_whitespace(first_text)
            )
            variant = F.concat(F.lit(":"), normalise_whitespace(text)).alias("variant")
            mismatches = pairs.filter(text_differs).select("locator", "first", variant)
            # Join key collisions can add false pairs but never drop any, so check full locators.
            confirmed = mismatches.join(
                candidates.hint("merge"), ["locator", "first"], "left_semi"
            )
            return save(confirmed.drop("first").distinct())

    def _fetch_texts(self, lookups: DataFrame, output_dir: str) -> DataFrame:
        """Fetch the text for each lookup into `output_dir`, reading each source file once.

        A bounded number of lookups is broadcast in each pass. Texts are shuffled for a sort-merge
        join only if their file exceeds that limit on its own.
        """
        counts_by_file = dict(lookups.groupBy("locator.file").count().collect())
        join_key = _short_key("locator").alias("key")
        for file_uris in _plan_read_passes(counts_by_file):
            pass_lookups = lookups.filter(F.col("locator.file").isin(file_uris))
            can_broadcast = (
                sum(counts_by_file[uri] for uri in file_uris) <= _REQUESTS_PER_PASS
            )
            pass_lookups = pass_lookups.select(join_key, "pair", "is_first").hint(
                "broadcast" if can_broadcast else "merge"
            )
            paths = [unquote(uri) for uri in file_uris]
            docs = self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(*paths)
            texts = docs.select(
                _row_locator(), F.coalesce("text", F.lit("")).alias("text")
            )
            matched = texts.select("*", join_key).join(pass_lookups, "key").drop("key")
            files.appending(matched).parquet(output_dir)
        return self.spark.read.schema(_TEXT_SCHEMA).parquet(output_dir)


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Run a new stream over all files of a Parquet table and return `DedupStream.groups`."""
    stream = DedupStream(spark, source, files.scratch_folder(spark, "exact-dedup"))
    stream.start().awaitTermination()
    return stream.groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the smallest id and all its columns.

    Null and duplicate ids are handled by `deduplicate_by_id`. The texts are staged in scratch space
    for the stream to read. For a stored table, `find_exact_duplicates` avoids this copy.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs)
    with files.temporary_folder(spark, "exact-dedup") as temp_dir:
        docs.select(F.col("doc_id").cast("long"), "text").write.parquet(
            f"{temp_dir}/texts"
        )
        stream = DedupStream(spark, f"{temp_dir}/texts", temp_dir)
        stream.start().awaitTermination()
        duplicate_ids = materialize(
            stream.groups().filter("NOT kept").select("doc_id"), "copies"
        )
    return exclude_ids(docs, duplicate_ids)


def _row_locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _short_key(*columns: str) -> Column:
    """Hash a locator to an 8-byte join key, so broadcast size is independent of path length."""
    return F.xxhash64(*columns)


def _plan_read_passes(counts_by_file: Mapping[str, int]) -> list[list[str]]:
    """Group files into passes within the lookup limit, with all oversized files in a final pass."""
    passes = []
    oversized_files = []
    remaining_capacity = 0
    for uri, count in sorted(counts_by_file.items()):
        if count > _REQUESTS_PER_PASS:
            oversized_files.append(uri)
        elif count > remaining_capacity:
            passes.append([uri])
            remaining_capacity = _REQUESTS_PER_PASS - count
        else:
            passes[-1].append(uri)
            remaining_capacity -= count
    return [*passes, oversized_files] if oversized_files else passes
