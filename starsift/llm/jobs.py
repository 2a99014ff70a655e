"""Jobs that run the corpus operators on the tables in a data directory with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import (
    embeddings,
    exact_dedup,
    language,
    licenses,
    mixing,
    packing,
    simhash,
    substrings,
    templates,
)
from starsift.sources.scans import spread
from starsift.sources.tables import table_path

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_REPEAT_BYTES = 100
MIN_COSINE = 0.95
SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence each document's text matches, and those it mentions (comma-separated)."""
    result = licenses.scan_licenses(_read_table(spark, data_dir, "documents"))
    return result.withColumn("licenses", F.array_join("licenses", ","))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate component."""
    docs = _read_table(spark, data_dir, "documents")
    result = simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return result.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication statistics per document and a digest of the remaining text."""
    deduplicated = substrings.remove_repeats(
        _read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked `held_out` from training."""
    docs = _read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = language.identify(docs, language.train(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return sequence_layout(_read_table(spark, data_dir, "documents"))


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and pack them into sequences, with a checksum for each chunk.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = packing.tokenize_and_split(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document id and the size of each document's exact-duplicate group."""
    groups = exact_dedup.find_exact_duplicates(spark, table_path(data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = templates.extract_text(_read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    plan = mixing.plan_mix(
        _read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MAX_COPIES
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and component, and whether it is kept."""
    result = embeddings.find_near_duplicates(
        _read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(data_dir, table_name)))
