"""Exact substring deduplication using suffix arrays.

A window is the `min_bytes` bytes starting at any offset in a text. A corpus is too large for one
suffix array, so windows are partitioned such that identical ones are always compared:

1. A window's anchor (minimizer) is the smallest hash of its half-length substrings. Adjacent
   windows usually share it and form a segment. Only segments with a repeated anchor are candidates.
2. Candidate segments are deduplicated map-side, keeping the earliest, and shuffled by anchor.
3. A suffix array over the segments for a batch of anchors sorts identical windows together. The
   earliest window in each run is the first occurrence.
4. Bytes covered by candidate windows that are not first occurrences are removed from each text.

Hashes are only used to select candidates. Every removal is based on an exact byte match.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.frames import map_rows, deduplicate_by_id, saved_steps, utf8
from starsift.llm.suffix_array import suffix_array
from starsift.sources.tables import materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of segments a task deduplicates at a time before the shuffle.
_SEGMENTS_PER_FLUSH = 100_000

# Approximate maximum bucket size when counting anchors.
_ANCHORS_PER_BUCKET = 1_000_000

# Anchor groups are batched until a suffix array has this many segments. Small arrays fit in cache.
_SEGMENTS_PER_ARRAY = 50


class _Segment(NamedTuple):
    doc_id: int
    start: int
    data: bytes
    is_split: bool


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, group_size: int = 4096
) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-long substring that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by offset in `text`. Substrings are matched against
    the input, may overlap and never cross document boundaries. Returns one row per document:
    `doc_id`, `n_bytes`, `spans` (the removed ranges, as `start` and exclusive `end`) and `kept`.
    `kept` is binary because a removal may split a multi-byte character.

    Null text is treated as empty, null and duplicate ids are handled by `deduplicate_by_id`, and
    empty input returns no rows. Anchors with more than `group_size` segments are salted to reduce
    skew, which does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    docs = deduplicate_by_id(docs.select("doc_id", "text")).select(
        "doc_id", utf8("text").alias("data")
    )
    with saved_steps(docs.sparkSession, "anchors") as save:
        chunks = save(_anchored_chunks(docs, min_bytes))
        candidates = materialize(
            _find_candidate_segments(chunks, group_size), "contested-windows"
        )
    with saved_steps(docs.sparkSession, "substrings") as save:
        segments = _extract_segments(docs.join(candidates, "doc_id"), min_bytes)
        group_earliest = save(_earliest_windows(segments, min_bytes))
        global_earliest = materialize(
            _merge_earliest_windows(group_earliest), "original-windows"
        )
    ranges = candidates.select("doc_id", "start", "end").join(
        global_earliest, "doc_id", "left"
    )
    return _remove_repeated_ranges(docs.join(ranges, "doc_id", "left"), min_bytes)


def _find_segments(
    data: bytes, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and anchor of each range of window offsets that share an anchor.

    `data` must be at least `min_bytes` long.
    """
    anchor_bytes = (min_bytes + 1) // 2
    width = 8 if anchor_bytes >= 8 else 1
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
        * _HASH_MULTIPLIER
    )
    hashes ^= hashes >> np.uint64(32)
    for step in _doubling_steps(width, anchor_bytes):
        hashes = (
            hashes[:-step] * (_HASH_MULTIPLIER + np.uint64(2 * step)) + hashes[step:]
        )
    anchors = hashes = hashes.view(np.int64)
    for step in _doubling_steps(1, min_bytes - anchor_bytes + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])

    # In periodic text, an anchor leaving the window is replaced by an identical one. Splitting
    # there at intervals keeps segments short and ensures the anchor is counted as repeated.
    changes = anchors[1:] != anchors[:-1]
    (splits,) = (changes | (hashes[: len(changes)] == anchors[:-1])).nonzero()
    if not (changed := changes[splits]).all():
        interval_ids = np.cumsum(changed) - changed + splits // min_bytes
        splits = splits[changed | (np.diff(interval_ids, prepend=-1) > 0)]
    bounds = np.concatenate(([0], splits + 1, [len(anchors)]))
    return bounds[:-1], bounds[1:], anchors[bounds[:-1]]


def _doubling_steps(covered: int, width: int) -> Iterator[int]:
    """Yield the shifts that widen a rolling aggregate from `covered` items to `width`."""
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def _anchored_chunks(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Batch document segments into one row per chunk, using the first `doc_id` as the `chunk` key.

    There is a segment for every few dozen bytes of text, so `ends` and `anchors` are packed into
    binary columns that Spark copies in bulk. `sizes` holds the segment count of each document.
    """
    chunk_size = _SEGMENTS_PER_FLUSH

    def pack_chunk(batch: list[tuple]) -> tuple:
        ids, _, ends, anchors = zip(*batch)
        sizes = [*map(len, ends)]
        return (
            ids[0],
            sum(sizes),
            ids,
            sizes,
            _pack(np.hstack(ends)),
            _pack(np.hstack(anchors)),
        )

    def find_anchors(rows: Iterator[tuple]) -> Iterator[tuple]:
        batch, n_segments = [], 0
        for doc_id, data in rows:
            if len(data) >= min_bytes:
                batch.append((doc_id, *_find_segments(data, min_bytes)))
                n_segments += len(batch[-1][1])
            if n_segments >= chunk_size:
                yield pack_chunk(batch)
                batch, n_segments = [], 0
        if batch:
            yield pack_chunk(batch)

    schema = "chunk long, n long, ids array<long>, sizes array<long>, ends binary, anchors binary"
    return map_rows(docs, find_anchors, schema, rows_per_batch=1)


def _find_repeated_anchors(chunks: DataFrame) -> DataFrame:
    """Return packed lists of each chunk's anchors that repeat in the corpus, and their `totals`.

    Counts are pre-aggregated per chunk, so a hot anchor cannot skew its bucket.
    """
    n_segments = chunks.agg(F.sum("n")).first()[0] or 0
    cores = chunks.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(cores, 1 + n_segments // _ANCHORS_PER_BUCKET)

    def count_anchors(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk_id, packed in rows:
            anchors, counts = np.unique(_unpack(packed), return_counts=True)
            order = np.argsort(anchors % n_buckets)
            buckets, offsets = np.unique(anchors[order] % n_buckets, return_index=True)
            for bucket, indices in zip(buckets.tolist(), np.split(order, offsets[1:])):
                yield bucket, chunk_id, _pack(anchors[indices]), _pack(counts[indices])

    def merge_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        if not (partial_counts := list(rows)):
            return
        _, chunk_ids, packed, counts = zip(*partial_counts)
        anchors, inverse = np.unique(_unpack(*packed), return_inverse=True)
        totals = np.bincount(inverse, _unpack(*counts))
        ends = np.cumsum([len(_unpack(chunk_anchors)) for chunk_anchors in packed])
        for chunk_id, indices in zip(chunk_ids, np.split(inverse, ends[:-1])):
            if len(repeated := indices[totals[indices] > 1]):
                yield chunk_id, _pack(anchors[repeated]), _pack(totals[repeated])

    schema = "bucket int, chunk long, anchors binary, counts binary"
    partials = map_rows(
        chunks.select("chunk", "anchors"), count_anchors, schema, rows_per_batch=64
    )
    schema = "chunk long, repeated binary, totals binary"
    merged = map_rows(
        partials.repartitionById(n_buckets, "bucket"), merge_counts, schema
    )
    per_chunk = merged.repartition("chunk").groupBy("chunk")
    anchor_counts = F.collect_list(F.struct("repeated", "totals")).alias("r")
    return per_chunk.agg(anchor_counts).select("chunk", "r.repeated", "r.totals")


def _find_candidate_segments(chunks: DataFrame, group_size: int) -> DataFrame:
    """Return each document's candidate segments as arrays of window offset ranges and anchors."""

    def select_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, _, ids, sizes, ends, anchors, repeated, totals in rows:
            ends = _unpack(ends)
            anchors = _unpack(anchors)
            repeated = _unpack(*repeated)
            doc_offsets = np.cumsum(sizes) - sizes
            starts = np.roll(ends, 1)
            starts[doc_offsets] = 0
            match_indices = (
                pc.index_in(anchors, pa.array(repeated)).fill_null(-1).to_numpy()
            )
            (selected,) = (match_indices >= 0).nonzero()
            n_salts = -(-_unpack(*totals)[match_indices[selected]] // group_size)
            columns = starts[selected], ends[selected], anchors[selected], n_salts
            bounds = [*selected.searchsorted(doc_offsets).tolist(), len(selected)]
            for doc_id, (start, end) in zip(ids.tolist(), pairwise(bounds)):
                if start < end:
                    yield doc_id, *(values[start:end] for values in columns)

    fields = ", ".join(
        f"{name} array<long>" for name in ("start", "end", "anchor", "parts")
    )
    chunks_with_counts = chunks.join(_find_repeated_anchors(chunks), "chunk")
    return map_rows(chunks_with_counts, select_candidates, f"doc_id long, {fields}")


def _pack(numbers: np.ndarray) -> bytes:
    return numbers.astype("<i8", copy=False).tobytes()


def _unpack(*packed: bytes) -> np.ndarray:
    return np.frombuffer(b"".join(packed), "<i8")


def _extract_segments(candidate_docs: DataFrame, min_bytes: int) -> DataFrame:
    """Extract candidate segment bytes, partitioned and sorted by anchor and salt (`part`)."""

    def slice_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        segment_rows = (
            (doc_id, start, data[start : end + min_bytes - 1], anchor, n_salts)
            for doc_id, data, *columns in rows
            for start, end, anchor, n_salts in zip(
                *(values.tolist() for values in columns)
            )
        )
        while distinct := _deduplicate_segments(
            islice(segment_rows, _SEGMENTS_PER_FLUSH)
        ):
            yield from distinct

    schema = "doc_id long, start long, data binary, anchor long, parts long"
    segments = map_rows(candidate_docs, slice_segments, schema, rows_per_batch=8192)
    salt = F.pmod(F.xxhash64("data"), F.col("parts")).alias("part")
    is_split = (F.col("parts") > 1).alias("is_split")
    salted = segments.select("anchor", salt, "doc_id", "start", "data", is_split)
    return salted.repartition("anchor", "part").sortWithinPartitions("anchor", "part")


def _earliest_windows(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ranges of windows that are first occurrences within their group.

    Windows of a salted anchor are emitted individually with their bytes, since they still need to
    be deduplicated across salts.
    """

    def emit_ranges(
        segment: _Segment, ranges: Iterable[tuple[int, int]]
    ) -> Iterator[tuple]:
        doc_id, base, data, is_split = segment
        for start, end in ranges:
            if is_split:
                for pos in range(start, end):
                    yield doc_id, base + pos, base + pos + 1, data[
                        pos : pos + min_bytes
                    ]
            else:
                yield doc_id, base + start, base + end, None

    def deduplicate_batch(batch: list[_Segment]) -> Iterator[tuple]:
        batch.sort()
        masks = _first_occurrences([segment.data for segment in batch], min_bytes)
        for segment, is_first in zip(batch, masks):
            yield from emit_ranges(segment, _find_runs(is_first).tolist())

    def deduplicate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        batch = []
        for _, group in groupby(rows, itemgetter(0, 1)):
            distinct = _deduplicate_segments(row[2:] for row in group)
            if len(distinct) > 1 or _may_repeat_itself(distinct[0][2], min_bytes):
                batch += map(_Segment._make, distinct)
            else:
                segment = _Segment._make(distinct[0])
                yield from emit_ranges(
                    segment, [(0, len(segment.data) - min_bytes + 1)]
                )
            if len(batch) >= _SEGMENTS_PER_ARRAY:
                yield from deduplicate_batch(batch)
                batch = []
        if batch:
            yield from deduplicate_batch(batch)

    schema = "doc_id long, start long, end long, window binary"
    return map_rows(segments, deduplicate_partition, schema, rows_per_batch=8192)


def _deduplicate_segments(segments: Iterable[tuple]) -> list[tuple]:
    """Keep the earliest `(doc_id, start, data, ...)` row for each distinct `data` value."""
    earliest = {}
    for row in segments:
        if row < earliest.setdefault(row[2], row):
            earliest[row[2]] = row
    return list(earliest.values())


def _may_repeat_itself(data: bytes, min_bytes: int) -> bool:
    """Check whether a segment could contain duplicate windows.

    This is only possible if the substring shared by all its windows occurs again in the segment.
    """
    n_windows = len(data) - min_bytes + 1
    return data.find(data[n_windows - 1 : min_bytes], n_windows) >= 0


def _first_occurrences(texts: list[bytes], min_bytes: int) -> list[np.ndarray]:
    """Return a mask per text, marking the offsets where a window first occurs across `texts`."""
    data = b"".join(texts)
    lengths = [len(text) for text in texts]
    ends = np.cumsum(lengths)
    order = suffix_array(data)
    starts = order[order + min_bytes <= np.repeat(ends, lengths)[order]]
    windows = sliding_window_view(np.frombuffer(data, np.uint8), min_bytes)[starts]
    is_new_window = np.append(True, (windows[1:] != windows[:-1]).any(axis=1))
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(starts, np.flatnonzero(is_new_window))] = True
    return np.split(is_first, ends[:-1])


def _merge_earliest_windows(candidates: DataFrame) -> DataFrame:
    """Merge per-group results into arrays of global first-occurrence ranges for each document."""
    position = F.struct("doc_id", "start", "end")
    salted = candidates.filter("window IS NOT NULL")
    merged = (
        salted.groupBy("window").agg(F.min(position).alias("first")).select("first.*")
    )
    earliest = candidates.filter("window IS NULL").drop("window").unionByName(merged)
    per_doc = earliest.repartition("doc_id").groupBy("doc_id")
    return per_doc.agg(F.collect_list(F.struct("start", "end")).alias("r")).selectExpr(
        "doc_id", "r.start AS original_start", "r.end AS original_end"
    )


def _remove_repeated_ranges(docs: DataFrame, min_bytes: int) -> DataFrame:
    def remove_duplicate_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, data, start, end, original_start, original_end in rows:
            if start is None:
                yield doc_id, len(data), [], data
                continue
            repeated = _coverage_mask(len(data), start, end)
            if original_start is not None:
                repeated &= ~_coverage_mask(len(data), original_start, original_end)
            windows = _find_runs(repeated)
            removed = _coverage_mask(
                len(data), windows[:, 0], windows[:, 1] + min_bytes - 1
            )
            deduplicated = np.frombuffer(data, np.uint8)[~removed].tobytes()
            yield doc_id, len(data), [
                *map(tuple, _find_runs(removed).tolist())
            ], deduplicated

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_rows(docs, remove_duplicate_spans, schema, rows_per_batch=256)


def _coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of positions covered by any range. `starts` and `ends` must each be unique."""
    deltas = np.zeros(length + 1, np.int32)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _find_runs(mask: np.ndarray) -> np.ndarray:
    """Return one (start, exclusive end) row for each maximal run of True values."""
    padded = np.concatenate(([False], mask, [False]))
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)
