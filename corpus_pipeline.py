"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the documents schema.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.llm import exact_dedup, jobs, language, mixing, simhash
from starsift.sources.scans import spread
from starsift.sources.tables import materialize, table_path, temporary_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labels and keep documents identified with p > 0.5."""
    return language.drop_unidentified(docs, language.train(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the first."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the first document of each cluster."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated rows keep their id."""
    return mixing.mix(docs, jobs.SOURCE_WEIGHTS, jobs.MAX_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence position to every chunk of every row, including repeated rows."""
    return jobs.sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`, writing each result as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *filter_stages, (last_name, last_stage) = STAGES
    with temporary_tables(spark, "pipeline") as save:
        for _, stage in filter_stages:
            docs = save(stage(spark, spread(docs), sf_dir))
        return materialize(last_stage(spark, spread(docs), sf_dir), last_name)
