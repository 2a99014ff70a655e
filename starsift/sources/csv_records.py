"""Split CSV files with headers into records in parallel, even if they have multiline fields.

A record ends at an unquoted LF or CRLF. A quote opens a quoted field only at the start of a field;
elsewhere it is literal text, as is a bare CR. Blank lines are skipped.

A file split read in isolation may or may not start inside quotes, so the first pass summarizes each
split under both assumptions. Combining these summaries in order determines the partial record
carried into each split, and a second pass extracts the records. The full text is never shuffled.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.python_rows import map_rows

# Without a limit, an unterminated quote would turn the rest of the file into a single record.
MAX_OPEN_BYTES = 32 * 2**20

_QUOTED = rb'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = re.compile(rb'(?:(?:%b"|(?!"))[^,]*+,)*+%b\Z' % (_QUOTED, _QUOTED))

_SPLIT_SUMMARY_SCHEMA = """file string, start long, first_line binary,
    n_if_outside long, rest_if_outside binary, n_if_inside long, rest_if_inside binary"""
_SPLIT_CONTEXT_SCHEMA = (
    "file string, start long, header binary, n long, before binary, is_last boolean"
)


@dataclass(frozen=True)
class CsvRecords:
    """The distinct header lines, and the data records as `row_no` and `csv_record`.

    `row_no` is a zero-based index across all files, ordered by file name.
    """

    headers: set[str]
    records: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read records from a CSV file or directory. The result is independent of the split size.

    Collects one row per split to the driver, on the same scale as Spark's own split listing. Each
    row carries at most one partial record.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    summary_df = map_rows(
        lines_df, _summarize_splits, _SPLIT_SUMMARY_SCHEMA, 1
    ).repartition("file")
    context_df = map_rows(
        summary_df.sortWithinPartitions("file", "start"),
        _chain_splits,
        _SPLIT_CONTEXT_SCHEMA,
    )

    headers, split_contexts, row_no = set(), {}, 0
    for file, start, header, n, carryover, is_last in sorted(
        context_df.collect(), key=itemgetter(0, 1)
    ):
        split_contexts[file, start] = (
            bytes(carryover),
            header is not None,
            row_no,
            is_last,
        )
        row_no += n
        if header is not None:
            headers.add(header.decode(errors="replace").removesuffix("\r"))
    broadcast_contexts = spark.sparkContext.broadcast(split_contexts)

    def extract_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        for split, split_rows in groupby(rows, itemgetter(0, 1)):
            carryover, has_header, first_row_no, is_last = broadcast_contexts.value[
                split
            ]
            records = _RecordAssembler(bytearray(carryover)).records(
                map(itemgetter(2), split_rows), is_last
            )
            if has_header:
                next(records, None)
            yield from enumerate(records, first_row_no)

    df = map_rows(lines_df, extract_records, "row_no long, csv_record binary", 4096)
    return CsvRecords(
        headers, df.withColumn("csv_record", F.col("csv_record").cast("string"))
    )


@dataclass
class _RecordAssembler:
    """Assembles lines into records. `rest` buffers a partial record with an unclosed quote."""

    rest: bytearray = field(default_factory=bytearray)
    n_records: int = 0

    def add(self, line: bytes) -> bytes | None:
        """Consume a line and return the record it completes, if any."""
        if self.rest or b'"' in line:
            if _ENDS_IN_QUOTES.match(b'"' + line if self.rest else line):
                if len(self.rest) <= MAX_OPEN_BYTES:
                    self.rest += line + b"\n"
                return None
            line = bytes(self.rest) + line
            self.rest.clear()
        record = line.removesuffix(b"\r")
        self.n_records += bool(record)
        return record

    def records(self, lines: Iterator[bytes], is_last_split: bool) -> Iterator[bytes]:
        for line in lines:
            if record := self.add(line):
                yield record
            elif len(self.rest) > MAX_OPEN_BYTES:
                raise ValueError(f"a quote stays open for over {MAX_OPEN_BYTES} bytes")
        if is_last_split and self.rest:
            yield bytes(self.rest[:-1])


def _summarize_splits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each split's record count and trailing partial record for both initial quote states.

    A single quote character is the placeholder for the carryover from the previous split.
    """
    for split, split_rows in groupby(rows, itemgetter(0, 1)):
        unquoted = _RecordAssembler()
        quoted = _RecordAssembler(bytearray(b'"'))
        first_line = None
        for _, _, line in split_rows:
            if first_line is None and line not in (b"", b"\r"):
                first_line = line
            unquoted.add(line)
            quoted.add(line)
        yield *split, first_line, unquoted.n_records, unquoted.rest, quoted.n_records, quoted.rest


def _chain_splits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each split's header (if any), record count and carryover from earlier splits."""
    for file, summaries in groupby(rows, itemgetter(0)):
        carryover = b""
        needs_header = True
        prev_context = None
        for _, start, first_line, *parse_results in summaries:
            if prev_context:
                yield *prev_context, False
            n, remainder = parse_results[2:] if carryover else parse_results[:2]
            header = first_line if needs_header else None
            needs_header &= header is None
            prev_context = [file, start, header, n - (header is not None), carryover]
            carryover = carryover + remainder[1:] if carryover and not n else remainder
            if len(carryover) > MAX_OPEN_BYTES:
                raise ValueError(
                    f"a quote stays open for over {MAX_OPEN_BYTES} bytes in {file}"
                )
        prev_context[3] += bool(carryover)
        yield *prev_context, True
