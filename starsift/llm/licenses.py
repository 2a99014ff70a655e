"""Detect licenses by the digest of their canonical form.

Case, punctuation, whitespace, list markers, copyright lines and spelling variants do not change a
license's meaning, so canonicalization removes or normalizes them. Any other difference prevents a
match. Each document is looked up in full, and also by complete paragraph and line to find notices
embedded in other text. Only built-in Spark functions are used, and unmatched paragraph and line
digests are filtered out before the shuffle.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import once
from starsift.llm.license_texts import known_texts
from starsift.sources.tables import materialize

MAX_KNOWN_TEXTS = 200_000

_KNOWN_LICENSE_SCHEMA = "license: string, text: string"

# Equivalent spellings, based on the SPDX matching guidelines. Variants that differ
# only by a space or a hyphen, such as "sub-license", need no entry.
_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "holder": "owner",
    "holders": "owners",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_NOT_WORD = r"[^\p{L}\p{N}]"

# Require a copyright symbol, year or placeholder to avoid false positives on lines of the license
# body that happen to begin with "copyright" or "(c)".
_COPYRIGHT_LINE = (
    r"^[^\p{L}\p{N}©]*+(?:©|c\)\s*\d{4}|copyright[\s:]*+(?:©|\(c\)|\d{4}|[<\[{]y))"
)
_LIST_MARKER = rf"^{_NOT_WORD}*+(?:\d{{1,2}}|[a-h]|i{{1,3}})[.)]\s"

# Ignored as part of the copyright notice above a license, but matched as a notice on its own.
_RIGHTS_RESERVED = "allrightsreserved"


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return `license` and `text` for common short licenses, file headers and one-line notices."""
    texts = F.from_json(
        F.lit(json.dumps(known_texts())), f"array<struct<{_KNOWN_LICENSE_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(texts))


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read `license` and `text` from a directory of `<identifier>.txt` files, e.g. the SPDX list."""
    texts = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    identifier = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return texts.select(identifier.alias("license"), F.col("value").alias("text"))


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Match each document's `text` against `known_licenses` (default: the built-in licenses).

    Returns `doc_id`; `digest`, the hex SHA-256 of the canonical text; `license`, the full-text
    match, if any; and `licenses`, the sorted list of all full-text, paragraph and line matches.
    If several licenses share a canonical text, the first by name is used.

    Null text is treated as empty and matches nothing. Rows are deduplicated by id (including null)
    and canonical text. Empty input returns an empty DataFrame. Raises `ValueError` if there are
    more than `MAX_KNOWN_TEXTS` distinct canonical license texts.
    """
    spark = docs.sparkSession
    digests = _known_digests(
        builtin_licenses(spark) if known_licenses is None else known_licenses
    )
    normalized = docs.select(
        "doc_id", once(_canonical_lines(F.col("text"))).alias("lines")
    )
    hashed = normalized.select(
        "*", once(_digest(_join_canonical_lines(F.col("lines")))).alias("whole")
    )

    multiline_paragraphs = F.split(F.array_join("lines", "\n"), "\n\n+")
    paragraphs = F.transform(
        multiline_paragraphs, lambda lines: F.array_join(F.split(lines, "\n"), "")
    )
    segment_digests = F.transform(F.concat(paragraphs, F.col("lines")), _digest)
    exploded = F.posexplode(F.array_prepend(segment_digests, F.col("whole"))).alias(
        "at", "digest"
    )
    joined = hashed.select("doc_id", "whole", exploded).join(
        F.broadcast(digests), "digest", "left"
    )
    matched = joined.filter("at = 0 OR license IS NOT NULL")
    return matched.groupBy("doc_id", F.col("whole").alias("digest")).agg(
        F.min(F.when(F.col("at") == 0, F.col("license"))).alias("license"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
    )


def _known_digests(known_licenses: DataFrame) -> DataFrame:
    """Build a lookup with one `license` per `digest` and check it is small enough to broadcast."""
    normalized = known_licenses.select(
        "license", once(_canonical_lines(F.col("text"))).alias("lines")
    )
    forms = F.array(_join_canonical_lines(F.col("lines")), F.array_join("lines", ""))
    variants = normalized.select("license", F.explode(forms).alias("form")).filter(
        "form <> ''"
    )
    by_digest = variants.groupBy(_digest(F.col("form")).alias("digest"))
    digests = materialize(
        by_digest.agg(F.min("license").alias("license")), "license-digests"
    )
    if digests.count() > MAX_KNOWN_TEXTS:
        raise ValueError(f"more than {MAX_KNOWN_TEXTS} known licence texts")
    return digests


def _canonical_lines(text: Column) -> Column:
    """Split text into normalized lines without word separators. Copyright lines become empty."""
    spellings = F.create_map(
        *(F.lit(word) for pair in _SPELLINGS.items() for word in pair)
    )

    def normalize_spelling(word: Column) -> Column:
        return F.when(word.isin(*_SPELLINGS), spellings[word]).otherwise(word)

    def canonicalize_line(line: Column) -> Column:
        words = F.split(F.regexp_replace(line, _LIST_MARKER, ""), f"{_NOT_WORD}+")
        return F.when(line.rlike(_COPYRIGHT_LINE), "").otherwise(
            F.array_join(F.transform(words, normalize_spelling), "")
        )

    lowercased = F.replace(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("&"), F.lit(" and ")
    )
    return F.transform(F.split(lowercased, r"\R"), canonicalize_line)


def _join_canonical_lines(lines: Column) -> Column:
    return F.array_join(F.array_remove(lines, _RIGHTS_RESERVED), "")


def _digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)
