"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing is planned from a length histogram, which
has at most `capacity` entries for any corpus. The plan is as good as one computed over all pieces
on a single machine. Spark then ranks the pieces within each length and joins them to the plan.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.frames import map_rows, utf8
from starsift.llm.tokenizing import TOKEN_ID, load_encoder
from starsift.sources.tables import collect_if_small, materialize

# Minimum salt bucket count and approximate maximum bucket size for ranking pieces of each length.
_MIN_SALT_BUCKETS = 64
_PIECES_PER_SALT_BUCKET = 1_000_000

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split into pieces of at most `capacity` tokens.

    Only a document's first piece may be shorter than `capacity`. Returns `doc_id`, `piece`
    (zero-based), `start` (token offset), `length` and `ids` (little-endian 32-bit integers).
    Null or empty text yields only the EOS token. Each row is a separate document, even if its id is
    null or duplicated, e.g. after mixing. The tokenizer file only needs to exist on the driver.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = None
        for doc_id, data in rows:
            encode = encode or load_encoder(broadcast_definition.value)
            ids = np.append(encode(data.decode(errors="replace")), eos_id).astype(
                TOKEN_ID
            )
            start = 0
            for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
                yield doc_id, piece, start, end - start, ids[start:end].tobytes()
                start = end

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_rows(docs.select("doc_id", utf8("text")), tokenize, schema)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and `offset`, overwriting any existing values.

    Pieces are contiguous within a sequence. `length` must be between 1 and `capacity`. All other
    columns must be sortable, as they break ties to keep the result deterministic. Duplicate rows
    are each assigned a position. Empty input returns an empty DataFrame.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        "length", F.struct("*").alias("row")
    )
    rows = materialize(rows, "pieces")
    histogram = collect_if_small(rows.groupBy("length").count(), capacity)
    counts = None if histogram is None else dict(zip(*histogram.to_pydict().values()))
    if counts is None or not all(length in range(1, capacity + 1) for length in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    slots = pieces.sparkSession.createDataFrame(_plan_slots(counts, capacity))
    n_buckets = max(
        _MIN_SALT_BUCKETS,
        math.ceil(max(counts.values(), default=0) / _PIECES_PER_SALT_BUCKET),
    )
    joined = _rank_within_length(rows, n_buckets).join(F.broadcast(slots), "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with `ids`, `doc_ids` and `lengths` in piece offset order."""
    piece = F.struct("offset", "doc_id", "length", "ids")
    ordered = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    return ordered.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def best_plan(counts: Mapping[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Try slack values 0, 1, 2, 4, ... and return the plan with the fewest sequences.

    Zero slack is not always best, as it can use up short pieces that later sequences need.
    """
    slacks = [0, *(1 << power for power in range(capacity.bit_length() - 1))]
    plans = (list(plan_sequences(counts, capacity, slack)) for slack in slacks)
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def plan_sequences(
    counts: Mapping[int, int], capacity: int, slack: int = 0
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece counts by length) and the number of sequences using each.

    Each pattern starts with the longest remaining piece and is filled as tightly as possible, or
    until at most `slack` tokens are unused. It is repeated as often as the remaining pieces allow.
    """
    remaining = Counter(dict(sorted(counts.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter(
            [longest, *_find_best_fill(remaining, capacity - longest, slack)]
        )
        remaining[longest] += 1
        repeats = min(remaining[length] // n for length, n in pattern.items())
        yield pattern, repeats
        for length, n in pattern.items():
            remaining[length] -= n * repeats
            if not remaining[length]:
                del remaining[length]


def _find_best_fill(
    available: Mapping[int, int], free_capacity: int, slack: int
) -> Iterator[int]:
    """Yield the lengths that best fill `free_capacity`, using a bitset subset-sum search.

    Bit s of `reachable` is set if sum s is possible. Long pieces are tried first, which saves the
    short ones for filling later gaps.
    """
    capacity_mask = (2 << free_capacity) - 1
    reachable = 1
    history = []
    for length, count in available.items():
        if reachable >> max(free_capacity - slack, 1):
            break
        for _ in range(min(count, free_capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            yield length
            total -= length


def _plan_slots(counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a table mapping each length's rank ranges to sequences and offsets.

    The table stays small because each pattern nearly exhausts the pieces of one length.
    """
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in best_plan(counts, capacity):
        offset = 0
        for length, n in pattern.items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n * repeats,
                    n,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += n * repeats
            offset += n * length
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _rank_within_length(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Add a zero-based `rank` within each length.

    The window is salted to avoid skew, since full-length pieces can make up most of a corpus.
    """
    salted = rows.withColumn("lane", F.pmod(F.xxhash64("row"), F.lit(n_buckets)))
    sizes = salted.groupBy("length", "lane").count()
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets = sizes.select(
        "length", "lane", (running_total - F.col("count")).alias("before")
    )
    row_num = F.row_number().over(Window.partitionBy("length", "lane").orderBy("row"))
    return salted.join(offsets, ["length", "lane"]).withColumn(
        "rank", F.col("before") + row_num - 1
    )
