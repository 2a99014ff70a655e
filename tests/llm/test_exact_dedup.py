import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.llm import exact_dedup, jobs, jobs_sql
from starsift.llm.exact_dedup import DedupStream
from starsift.sources import files
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_df,
    get_physical_plan,
    setting,
    collect_sorted_tuples,
)

GROUP_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def write_documents(directory, name, rows):
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(StructType.fromDDL(DOCUMENTS_SCHEMA), rows),
        directory / f"{name}.parquet",
    )


def run_until_caught_up(stream):
    query = stream.start()
    query.awaitTermination()
    return query


@pytest.fixture
def fetches(monkeypatch):
    """Record whether each pass over the source shuffles and which texts it outputs."""
    calls, original_appending = [], files.appending

    def spy_appending(df):
        has_shuffle = "Exchange hashpartitioning" in get_physical_plan(df)
        texts = {row.locator: row.text for row in df.collect()}
        calls.append((has_shuffle, sorted(texts.values())))
        return original_appending(df)

    monkeypatch.setattr(files, "appending", spy_appending)
    return calls


def test_job_matches_reference_sql(spark, data_dir):
    actual = jobs.exact_duplicate_groups(spark, data_dir)
    assert_matches_sql(actual, jobs_sql.EXACT_DUPLICATE_GROUPS, data_dir)


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[::-1],
        " ",
        "One TWO\x0b\x0cthree",
        "one ",
        "no ",
        "no ",
    ]
    write_documents(tmp_path, "documents", list(enumerate(texts)))
    actual = jobs.exact_duplicate_groups(spark, str(tmp_path))
    assert_matches_sql(actual, jobs_sql.EXACT_DUPLICATE_GROUPS, str(tmp_path))


def test_restart_restores_rocksdb_state_and_reads_only_new_files(spark, tmp_path):
    source = tmp_path / "my corpus"
    stream = DedupStream(spark, str(source), str(tmp_path / "dedup"))
    write_documents(source, "first", [(5, "a b"), (6, "c"), (7, "a\nb")])
    run_until_caught_up(stream)
    write_documents(source, "second", [(1, "a  b"), (8, "d"), (8, "d"), (None, "c")])
    (state,) = run_until_caught_up(stream).lastProgress["stateOperators"]

    assert (state["numRowsTotal"], state["numRowsUpdated"]) == (3, 2)
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert collect_sorted_tuples(stream.groups(), *GROUP_COLUMNS) == [
        (1, 1, 3, True),
        (5, 1, 3, False),
        (6, 6, 1, True),
        (7, 1, 3, False),
        (8, 8, 2, False),
        (8, 8, 2, True),
    ]


def test_resolves_digest_collisions_by_comparing_bytes(spark, tmp_path):
    write_documents(tmp_path / "in", "first", [(1, "aa"), (2, "bb"), (3, "aa")])
    write_documents(
        tmp_path / "in", "second", [(4, "bb"), (5, ""), (6, None), (7, "aa")]
    )

    def parity_digest(text):
        return (F.length(text) % 2).cast("string")

    stream = DedupStream(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), parity_digest, 1
    )
    run_until_caught_up(stream)
    assert [
        row[1] for row in collect_sorted_tuples(stream.groups(), *GROUP_COLUMNS)
    ] == [1, 2, 1, 2, 5, 5, 1]


def test_filters_out_unique_texts_without_shuffle(spark, tmp_path, fetches):
    write_documents(
        tmp_path / "in", "first", list(enumerate(["a b", "c", "d", "a  b", "e"]))
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        run_until_caught_up(
            DedupStream(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        )
    assert fetches == [(False, ["a  b", "a b"])]


def test_only_digest_matches_look_up_first_occurrence(spark, tmp_path, monkeypatch):
    lookup_ids = []
    original_join = exact_dedup.join_in_lanes

    def spy_join(df, *args, **kwargs):
        lookup_ids.append(collect_sorted_tuples(df, "doc_id"))
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(exact_dedup, "join_in_lanes", spy_join)
    stream = DedupStream(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    write_documents(
        tmp_path / "in", "first", [(2, "a"), (3, "b"), (4, "a"), (5, None), (5, None)]
    )
    run_until_caught_up(stream)
    write_documents(tmp_path / "in", "second", [(1, "b"), (6, "c"), (None, "c")])
    run_until_caught_up(stream)
    assert lookup_ids == [[(4,), (5,)], [(1,)]]
    assert [
        row[1] for row in collect_sorted_tuples(stream.groups(), *GROUP_COLUMNS)
    ] == [1, 2, 1, 2, 5, 5, 6]


def test_joins_totals_only_for_groups_with_duplicates(spark, tmp_path):
    write_documents(
        tmp_path / "in", "first", [(1, "a"), (1, "b"), (2, "a"), (3, None), (None, "b")]
    )
    actual = exact_dedup.find_exact_duplicates(spark, str(tmp_path / "in"))
    assert re.search(r"Filter .*group_size#\d+L > 1", get_physical_plan(actual))
    assert collect_sorted_tuples(actual, *GROUP_COLUMNS) == [
        (1, 1, 1, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
    ]


def test_excludes_rows_with_null_digest(spark, tmp_path):
    write_documents(tmp_path / "in", "first", [(1, "a"), (2, None), (3, "")])

    def null_if_empty(text):
        return F.nullif(text, F.lit(""))

    stream = DedupStream(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), null_if_empty
    )
    run_until_caught_up(stream)
    assert collect_sorted_tuples(stream.groups(), *GROUP_COLUMNS) == [(1, 1, 1, True)]


def test_fetches_duplicates_in_multiple_passes_to_bound_broadcast_size(
    spark, tmp_path, fetches, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_REQUESTS_PER_PASS", 3)
    for file_index, texts in enumerate(["abx", "cccc", "ay", "bz", "w", "dddd"]):
        write_documents(
            tmp_path / "documents.parquet",
            file_index,
            list(enumerate(texts, 10 * file_index)),
        )
    actual = jobs.exact_duplicate_groups(spark, str(tmp_path))
    assert fetches == [
        (False, list("aab")),
        (False, list("b")),
        (True, list("ccccdddd")),
    ]
    assert_matches_sql(actual, jobs_sql.EXACT_DUPLICATE_GROUPS, str(tmp_path))


@pytest.mark.parametrize("keys", [1, 2**62])
def test_groups_edge_case_rows_despite_digest_and_short_key_collisions(
    spark, tmp_path, monkeypatch, keys
):
    monkeypatch.setattr(
        exact_dedup, "_short_key", lambda *cols: F.xxhash64(*cols) % keys
    )
    write_documents(
        tmp_path / "in",
        "first",
        [(1, "aa"), (2, "bb"), (2, "bb"), (3, None), (None, "aa")],
    )
    write_documents(
        tmp_path / "in", "second", [(1, "c"), (4, ""), (5, "aa"), (6, "d"), (7, "eee")]
    )
    write_documents(tmp_path / "in", "third", [])

    def length_digest(text):
        return F.length(text).cast("string")

    stream = DedupStream(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), length_digest
    )
    run_until_caught_up(stream)
    assert collect_sorted_tuples(stream.groups(), *GROUP_COLUMNS) == [
        (1, 1, 1, True),
        (1, 1, 2, True),
        (2, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 3, 2, False),
        (5, 1, 2, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
    ]


@pytest.mark.parametrize("rows", [[], [(None, "a")], [(1, "a"), (2, None)]])
def test_batch_without_duplicates_fetches_no_text(spark, tmp_path, fetches, rows):
    write_documents(tmp_path / "in", "first", rows)
    actual = exact_dedup.find_exact_duplicates(spark, str(tmp_path / "in"))
    assert collect_sorted_tuples(actual, *GROUP_COLUMNS) == [
        (i, i, 1, True) for i, _ in rows if i is not None
    ]
    assert fetches == []


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path):
    class CrashingDedupStream(DedupStream):
        def _judge_batch(self, batch, batch_id):
            super()._judge_batch(batch, batch_id)
            raise RuntimeError("lost before the commit")

    write_documents(tmp_path / "in", "first", [(1, "x"), (2, "x")])
    stream_args = spark, str(tmp_path / "in"), str(tmp_path / "out")
    with pytest.raises(Exception, match="lost before the commit"):
        run_until_caught_up(CrashingDedupStream(*stream_args))
    run_until_caught_up(DedupStream(*stream_args))
    assert collect_sorted_tuples(
        DedupStream(*stream_args).groups(), *GROUP_COLUMNS
    ) == [(1, 1, 2, True), (2, 1, 2, False)]


def test_drop_exact_duplicates_keeps_first_row_and_preserves_columns(spark):
    rows = [(3, "x y"), (3, "x y"), (4, "x\ty"), (5, None), (6, ""), (None, "z")]
    docs = add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (3, "x y"),
        (5, None),
    ]
