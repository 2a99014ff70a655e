import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starsift import schemas
from starsift.plans import preparation, stores
from starsift.sources import files
from starsift.sources.running_table import MergeOnReadTable
from starsift.sources.stores import PredictionStore
from starsift.sources.tables import append_with_ids, read_table, save_table
from tests.support import make_df, collect_sorted_tuples

KEYED_SCHEMA = "record_id long, review_id string, batch_id long, text string"


def get_data_files(store) -> set[str]:
    return set(store.read().inputFiles())


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    store = PredictionStore(spark, str(tmp_path / "store"))
    initial_rows = [(8, "7", 1, "old"), (9, "07", 1, "kept"), (7, "7", 9999, "far")]
    store.upsert(make_df(spark, KEYED_SCHEMA, initial_rows))
    initial_files = get_data_files(store)
    updates = [
        (1, "7", 1, "first"),
        (2, "7", 1, None),
        (3, "7", 2, "next"),
        (4, "8", 9999, "added"),
    ]
    store.upsert(make_df(spark, KEYED_SCHEMA, updates))
    assert collect_sorted_tuples(store.read(), "review_id", "batch_id", "text") == [
        ("07", 1, "kept"),
        ("7", 1, None),
        ("7", 2, "next"),
        ("7", 9999, "far"),
        ("8", 9999, "added"),
    ]
    assert len(initial_files) == 2 and len(initial_files & get_data_files(store)) == 1


def test_upsert_batch_appends_unless_it_updates_existing_rows(spark, tmp_path):
    store = PredictionStore(spark, str(tmp_path))
    store.upsert_batch(make_df(spark, KEYED_SCHEMA, [(1, "a", 0, "x")]))
    initial_files = get_data_files(store)
    store.upsert_batch(
        make_df(spark, KEYED_SCHEMA, [(2, "a", 1, None), (3, "b", 1, "y")])
    )
    assert initial_files < get_data_files(store)
    ids = collect_sorted_tuples(store.read(), "review_id", "batch_id", "record_id")

    PredictionStore(spark, str(tmp_path)).upsert_batch(
        make_df(spark, KEYED_SCHEMA, [(2, "a", 1, "z")])
    )
    assert collect_sorted_tuples(store.read(), "batch_id", "text") == [
        (0, "x"),
        (1, "y"),
        (1, "z"),
    ]
    assert (
        collect_sorted_tuples(store.read(), "review_id", "batch_id", "record_id") == ids
    )


def test_interrupted_commit_preserves_rows_and_snapshot_isolation(
    spark, tmp_path, monkeypatch
):
    store = PredictionStore(spark, str(tmp_path))
    store.start_from(
        make_df(spark, KEYED_SCHEMA, [(1, "a", 0, "old"), (2, "b", 0, "kept")])
    )
    snapshot_df = store.read()
    updates_df = make_df(spark, KEYED_SCHEMA, [(1, "a", 0, "new")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish_text", lambda *_: 1 / 0)
        store.upsert(updates_df)
    assert collect_sorted_tuples(store.read(), "record_id", "text") == [
        (1, "old"),
        (2, "kept"),
    ]
    store.upsert(updates_df)
    assert collect_sorted_tuples(store.read(), "record_id", "text") == [
        (1, "new"),
        (2, "kept"),
    ]
    assert collect_sorted_tuples(snapshot_df, "record_id", "text") == [
        (1, "old"),
        (2, "kept"),
    ]
    unused = store.table.unused_folders()
    assert unused and not any(
        folder in file for folder in unused for file in get_data_files(store)
    )


@pytest.mark.parametrize(
    "job", [stores.upsert_prediction_history, stores.redrive_failed_records]
)
def test_preserves_existing_ids_and_assigns_higher_ids_to_new_rows(
    spark, data_dir, tmp_path, job
):
    existing_df = read_table(spark, data_dir, "scored_reviews")
    existing_ids = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            existing_df, *schemas.PREDICTION_KEY, "record_id"
        )
    }
    job(spark, data_dir, str(tmp_path))
    store = PredictionStore(spark, str(tmp_path))
    rows = collect_sorted_tuples(store.read(), *schemas.PREDICTION_KEY, "record_id")
    assert len({row[2] for row in rows}) == len(rows) > len(existing_ids)
    assert all(
        (
            r[2] == existing_ids[r[:2]]
            if r[:2] in existing_ids
            else r[2] > max(existing_ids.values())
        )
        for r in rows
    )


def test_incremental_upserts_match_bulk_upsert(spark, odd_dir, tmp_path):
    feed_df = read_table(spark, odd_dir, "prediction_feed").withColumnRenamed(
        "seq", "record_id"
    )
    bulk_store, incremental_store = (
        PredictionStore(spark, str(tmp_path / name)) for name in ("whole", "pieces")
    )
    bulk_store.upsert(feed_df)
    for predicate in (
        "record_id < 50",
        "record_id BETWEEN 50 AND 99",
        "false",
        "record_id > 99",
    ):
        incremental_store.upsert(feed_df.filter(predicate))
    assert collect_sorted_tuples(
        incremental_store.read().drop("record_id")
    ) == collect_sorted_tuples(bulk_store.read().drop("record_id"))


def test_failed_upsert_leaves_store_unchanged(spark, tmp_path):
    store = PredictionStore(spark, str(tmp_path))
    df = make_df(spark, KEYED_SCHEMA, [(1, "a", 0, "x")])
    store.upsert(df)
    with pytest.raises(Exception, match="broken"):
        store.upsert(df.withColumn("text", F.raise_error("broken").cast("string")))
    assert collect_sorted_tuples(store.read(), "text") == [("x",)]


@pytest.mark.parametrize(
    "job", [stores.upsert_prediction_history, stores.route_dead_letters]
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run_rows = collect_sorted_tuples(job(spark, odd_dir, str(tmp_path)))
    assert (
        first_run_rows
        and collect_sorted_tuples(job(spark, odd_dir, str(tmp_path))) == first_run_rows
    )


def test_second_redrive_returns_only_unrecovered_records(spark, odd_dir, tmp_path):
    first_run_df = stores.redrive_failed_records(spark, odd_dir, str(tmp_path))
    second_run_df = stores.redrive_failed_records(spark, odd_dir, str(tmp_path))
    assert 0 < second_run_df.count() < first_run_df.count()
    assert collect_sorted_tuples(second_run_df) == collect_sorted_tuples(
        first_run_df.filter("NOT recovered")
    )


def test_append_preserves_existing_ids_and_assigns_higher_unique_ids(
    spark, small_data_dir, tmp_path
):
    existing_ids = collect_sorted_tuples(
        read_table(spark, small_data_dir, "realtime_predictions"), "id"
    )
    for _ in range(2):
        live_df = stores.append_live_predictions(spark, small_data_dir, str(tmp_path))
        assert (
            collect_sorted_tuples(live_df.filter("NOT appended"), "id") == existing_ids
        )
        existing_ids = collect_sorted_tuples(live_df, "id")
        assert len(set(existing_ids)) == len(existing_ids)


def test_empty_feed_writes_nothing(spark, empty_dir, tmp_path):
    assert stores.append_batch_metrics(
        spark, empty_dir, str(tmp_path / "metrics")
    ).isEmpty()
    assert not any(tmp_path.iterdir())


def test_append_does_not_commit_orphaned_task_output(spark, tmp_path):
    df = make_df(spark, "x int", [(1,)])
    append_with_ids(df, str(tmp_path), after=0)
    # Simulate files left by a writer that crashed between task commit and job commit.
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    for i, part_file in enumerate(list(tmp_path.glob("part-*"))):
        shutil.copy(part_file, orphaned_task_dir / f"part-leftover-{i}.parquet")
    append_with_ids(df, str(tmp_path), after=0)
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_labelling_saves_all_columns_logs_counts_and_is_idempotent(
    spark, tmp_path, caplog
):
    reviews_df = make_df(
        spark, schemas.REVIEWS, [{"score": 5, "text": "\N{NO-BREAK SPACE}a b\n"}, {}]
    )
    with caplog.at_level("INFO", "starsift"):
        labelled_df = preparation.save_labelled(reviews_df, str(tmp_path / "once"))
    assert "'positive': 1, 'unrated': 1" in caplog.text
    assert labelled_df.columns == [*schemas.REVIEWS.names, "true_label"]
    assert collect_sorted_tuples(
        preparation.save_labelled(labelled_df, str(tmp_path / "twice"))
    ) == collect_sorted_tuples(labelled_df)


def test_save_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="something other"):
        save_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert files.scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_merge_on_read_table_reads_only_latest_epoch(spark, tmp_path):
    changes = [[("a", 1), (None, 1)], [("b", 2)], [(None, 3)], [], [("a", 5)]]
    batches = [make_df(spark, "key string, n int", rows) for rows in changes]
    table = MergeOnReadTable(
        spark, str(tmp_path), batches[0].schema, ["key"], batches_per_epoch=2
    )
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.update(batches[batch_id], batch_id)
    assert collect_sorted_tuples(table.read()) == [(None, 3), ("a", 5), ("b", 2)]
    assert all("epoch=2" in path for path in table.read().inputFiles())
    with pytest.raises(ValueError, match="another checkpoint"):
        table.update(batches[0], 0)

    # Simulate an in-progress write of the last batch.
    (tmp_path / "epoch=2" / "batch=4" / "_SUCCESS").unlink()
    assert collect_sorted_tuples(table.read()) == [(None, 3), ("a", 1), ("b", 2)]
