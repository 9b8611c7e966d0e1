from __future__ import annotations

from contextlib import suppress
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from laurelmart import schemas, scratch
from laurelmart.session import run_concurrently
from laurelmart.sources.warehouse import Table, Warehouse
from tests.support import fail_on_read, create_df, rows, write_parquet

NOTES = Table("notes", schemas.schema(id=schemas.BIGINT, note=schemas.STRING))
OTHER = Table("other", NOTES.schema)


def notes(spark, *ids):
    return create_df(
        spark, NOTES.schema, [(note_id, f"note {note_id}") for note_id in ids]
    ).coalesce(1)


def keys(spark, *ids):
    return create_df(spark, "id bigint", zip(ids))


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert warehouse.read(NOTES).schema == NOTES.schema
    assert warehouse.read(NOTES).isEmpty()


def test_create_preserves_rows_and_recreate_truncates(spark, warehouse):
    warehouse.replace(NOTES, notes(spark, 1))
    with warehouse.change() as txn:
        txn.create(NOTES)
    assert rows(warehouse.read(NOTES)) == [(1, "note 1")]
    with warehouse.change() as txn:
        txn.recreate(NOTES)
    assert warehouse.read(NOTES).isEmpty()


def test_write_matches_columns_by_name_and_rejects_missing_columns(spark, warehouse):
    warehouse.replace(
        NOTES, create_df(spark, "NOTE string, spare int, Id int", [("x", 0, 1)])
    )
    assert rows(warehouse.read(NOTES)) == [(1, "x")]
    with pytest.raises(ValueError, match="note"):
        warehouse.replace(NOTES, keys(spark, 1))


def test_failed_transaction_publishes_nothing(spark, warehouse):
    warehouse.replace(NOTES, notes(spark, 1, 2))
    with pytest.raises(Exception, match="broken on purpose"), warehouse.change() as txn:
        txn.delete(NOTES, keys(spark, 1))
        txn.append(OTHER, notes(spark, 3))
        txn.bookmarks["place"] = 1
        txn.append(NOTES, fail_on_read(notes(spark, 4)))
    assert rows(warehouse.read(NOTES), "id") == [(1,), (2,)]
    assert warehouse.read(OTHER).isEmpty() and not warehouse.change().bookmarks


def test_reads_are_snapshot_isolated(spark, warehouse):
    warehouse.replace(NOTES, notes(spark, 1))
    snapshot_df = warehouse.read(NOTES)
    warehouse.replace(NOTES, snapshot_df.withColumn("id", F.col("id") + 1))
    assert (rows(snapshot_df, "id"), rows(warehouse.read(NOTES), "id")) == (
        [(1,)],
        [(2,)],
    )


def test_stale_transaction_fails_on_write_conflict(spark, warehouse):
    stale_txn = warehouse.change()
    stale_txn.replace(NOTES, notes(spark, 1))
    warehouse.replace(NOTES, notes(spark, 2))
    with pytest.raises(FileExistsError):
        stale_txn.publish()
    assert rows(warehouse.read(NOTES), "id") == [(2,)]


def test_transaction_starts_from_latest_version(warehouse):
    for commit_count in range(40):
        with warehouse.change() as txn:
            assert txn.bookmarks.get("count", 0) == commit_count
            txn.bookmarks["count"] = commit_count + 1


def test_delete_does_not_rewrite_files_or_affect_later_appends(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(NOTES, notes(spark, 1, 1, 2))
        txn.append(NOTES, notes(spark, 3, None))
    paths_before = txn.paths_in_use()
    with warehouse.change() as txn:
        assert (
            txn.delete(NOTES, keys(spark, 9, None)) == 0
            and txn.paths_in_use() == paths_before
        )
        assert (
            txn.delete(NOTES, keys(spark, 1)) == 2 and txn.paths(NOTES) == paths_before
        )
        assert txn.delete(NOTES, keys(spark, 1)) == 0
        assert (
            txn.delete(
                NOTES, create_df(spark, "note string", [("note 3",), ("note 1",)])
            )
            == 1
        )
        txn.append(NOTES, notes(spark, 1))
    assert rows(warehouse.read(NOTES), "id") == [(None,), (1,), (2,)]

    with warehouse.change() as txn:
        assert txn.compact(NOTES) == 3
    assert len(txn.paths_in_use()) == 1 and rows(warehouse.read(NOTES), "id") == [
        (None,),
        (1,),
        (2,),
    ]


def test_deleting_all_rows_leaves_empty_table(spark, warehouse):
    warehouse.replace(NOTES, notes(spark, 1))
    with warehouse.change() as txn:
        txn.delete(NOTES, keys(spark, 1))
    assert warehouse.read(NOTES).isEmpty()


def test_upsert_inserts_new_rows_and_replaces_existing_rows(spark, warehouse):
    with warehouse.change() as txn:
        txn.upsert(NOTES, notes(spark, 1, 2), keys(spark, 1, 2))
        txn.upsert(
            NOTES,
            create_df(spark, NOTES.schema, [(2, None), (3, "new")]),
            keys(spark, 2, 3),
        )
    assert rows(warehouse.read(NOTES)) == [(1, "note 1"), (2, None), (3, "new")]


def test_external_files_are_never_modified(spark, tmp_path):
    path = write_parquet(
        tmp_path / "100% é" / "notes.parquet", NOTES.schema, [(1, "a"), (2, "b")]
    )
    original_bytes = Path(path).read_bytes()
    warehouse = Warehouse.starting_with(spark, {NOTES: path})
    with warehouse.change() as txn:
        txn.delete(NOTES, keys(spark, 1))
    assert (
        rows(warehouse.read(NOTES)) == [(2, "b")]
        and Path(path).read_bytes() == original_bytes
    )
    with pytest.raises(FileNotFoundError):
        Warehouse.starting_with(spark, {NOTES: str(tmp_path / "missing")})


def test_external_partitioned_directory_retains_partition_column(spark, tmp_path):
    notes(spark, 1, 2).write.partitionBy("id").parquet(str(tmp_path / "notes"))
    assert rows(
        Warehouse.starting_with(spark, {NOTES: str(tmp_path / "notes")}).read(NOTES),
        "id",
    ) == [(1,), (2,)]


def test_stage_writes_to_shared_checkpoint_dir(spark):
    (file_uri,) = scratch.stage(notes(spark, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_uri


def test_scratch_scope_removes_only_its_own_temp_dirs(spark):
    unscoped_df = scratch.stage(notes(spark, 1))
    with scratch.scratch_scope():
        scoped_dirs = run_concurrently(
            spark,
            lambda: scratch.create_temp_folder(spark),
            lambda: scratch.create_temp_folder(spark),
        )
        assert all(Path(temp_dir).exists() for temp_dir in scoped_dirs)
    assert (
        not any(Path(temp_dir).exists() for temp_dir in scoped_dirs)
        and unscoped_df.count() == 1
    )


def test_exactly_one_concurrent_publish_succeeds(spark, warehouse):
    def try_publish(txn) -> bool:
        with suppress(FileExistsError):
            txn.publish()
            return True
        return False

    for _ in range(10):
        assert (
            sum(
                run_concurrently(
                    spark, *(partial(try_publish, warehouse.change()) for _ in range(8))
                )
            )
            == 1
        )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: row_counts.append(spark.range(5).count())
        )
    assert row_counts == [5]
