"""Small synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """anchor bits block component_id copies count data digest end fingerprint first guess id
    kept lane length lines locator node offset origin rank row score size start _lane""".split()


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  TWO\tthree",
    "Größe ÉTÉ 日本語 \U0001f600 no break here \x00 " * 8,
    "12 34 56 !!",
    "a" * 3000,
    "ab" * 700,
    generate_text(0, 30_000),
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with positional IDs and conflicting columns."""
    return add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))).repartition(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and a column with a dot in its name."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    """Read the documents in `data_dir` into a mapping of ID to text, ordered by ID."""
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
