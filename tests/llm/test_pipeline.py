from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starsift.llm import conversations, frames, jobs
from starsift.sources.tables import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_conversations import MESSAGES_SCHEMA
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, small_data_dir):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents.parquet", "embeddings.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_data_dir}/{name}").empty_table(), corpus_dir / name
        )
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_rows = [
        (i, generate_text(i + 1, 400), "en", ["a", "a", "b", None][i % 4])
        for i in range(40)
    ]
    text = clean_rows[0][1]
    rows = [
        *clean_rows,
        clean_rows[1],
        (None, "no id"),
        (40, None, "en"),
        (41, "12 34"),
        (42, EDGE_CASE_TEXTS[-1]),
    ]
    rows += [(50, text.replace(" ", "\n"), None, "b"), (51, text.upper(), "en", "b")]
    add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs = input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")

    stage_id_counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_df.dtypes
        stage_id_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id"))
        )
    assert stage_id_counts[0] == Counter([*range(40), 1, None, 42, 50, 51])
    assert stage_id_counts[1] == Counter([*range(40), 42, 51])
    assert stage_id_counts[2] == Counter([*range(40), 42])
    assert (
        set(stage_id_counts[3]) < set(stage_id_counts[2])
        and max(stage_id_counts[3].values()) == 3
    )

    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    packed_df = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0")
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_tuples(packed_df, "doc_id"))
        == stage_id_counts[3]
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.license_report,
        jobs.repeated_passages,
        jobs.page_texts,
        jobs.embedding_components,
    ],
)
def test_empty_tables_produce_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_empty_messages_table_produces_no_conversations(spark):
    turns = conversations.link_replies(make_df(spark, MESSAGES_SCHEMA, []))
    assert conversations.render_transcripts(turns).collect() == []
