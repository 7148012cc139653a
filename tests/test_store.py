"""Tests for table operations, the store lifecycle and scratch storage."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from carelens.runtime import (
    materialize,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from carelens.schemas import GEO, QUALITY, STORE_TABLES
from carelens.sources import files
from carelens.sources.datasets import scan
from carelens.sources.store import (
    PartialTeardown,
    Store,
    create_scratch_store,
    set_up_store,
    tear_down_store,
)
from tests.comparison import assert_same_rows
from tests.made_up import friday, table


def create_ratings_df(spark, *rows):
    return table(
        spark, QUALITY, [dict(zip(QUALITY.columns, row, strict=True)) for row in rows]
    )


def test_new_tables_are_empty_with_expected_schemas(store):
    for spec in STORE_TABLES:
        assert store.read(spec).schema == spec.schema
        assert store.read(spec).isEmpty()


def test_setup_fails_without_changes_if_any_table_exists(spark, tmp_path):
    Store(spark, str(tmp_path)).table(GEO).create()
    with pytest.raises(FileExistsError, match="geo"):
        set_up_store(spark, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["geo"]


def test_plain_parquet_tables_are_readable_and_not_shadowed_by_setup(spark, tmp_path):
    rows = [("a", friday(0), 1)]
    create_ratings_df(spark, *rows).write.partitionBy("snapshot_date").parquet(
        str(tmp_path / "quality")
    )
    with pytest.raises(FileExistsError, match="quality"):
        set_up_store(spark, str(tmp_path))
    with pytest.raises(FileExistsError, match="another place"):
        set_up_store(spark, str(tmp_path / "other"), str(tmp_path / "other"))

    assert [path.name for path in tmp_path.iterdir()] == ["quality"]
    assert_same_rows(scan(spark, str(tmp_path), QUALITY), rows)


def test_teardown_fails_without_changes_if_any_table_is_missing(spark, store):
    store.table(GEO).drop()
    with pytest.raises(FileNotFoundError, match="geo"):
        tear_down_store(spark, store.root.uri)
    assert store.root.names() == ["hospital", "quality", "weekly_info"]


def test_teardown_removes_only_store_tables(spark, store):
    (store.root / "notes.txt").write_line("keep me")
    tear_down_store(spark, store.root.uri)
    assert store.root.names() == ["notes.txt"]


def test_teardown_drops_tables_from_previous_run_but_keeps_data_files(
    spark, store, tmp_path, monkeypatch
):
    store.table(QUALITY).append(create_ratings_df(spark, ("a", friday(0), 1)))
    data_files = set(tmp_path.rglob("*.parquet"))
    monkeypatch.setattr(files, "_folders_made_in_this_run", set())

    with pytest.raises(PartialTeardown) as exc_info:
        tear_down_store(spark, store.root.uri)
    assert len(exc_info.value.folders) == len(STORE_TABLES)
    assert exc_info.value.bytes_left >= sum(path.stat().st_size for path in data_files)
    assert data_files and set(tmp_path.rglob("*.parquet")) == data_files
    with pytest.raises(FileNotFoundError):
        store.read(QUALITY)
    assert set_up_store(spark, store.root.uri).read(QUALITY).isEmpty()


def test_externally_created_folder_cannot_be_removed(folder):
    with pytest.raises(PermissionError):
        folder.remove()
    assert folder.exists()


def test_partition_overwrite_preserves_other_partitions_and_later_appends(spark, store):
    quality = store.table(QUALITY)
    initial_rows = [("a", friday(0), 1), ("a", friday(1), 1), ("a", friday(2), 1)]
    quality.append(create_ratings_df(spark, *initial_rows))
    before_df = quality.read()
    quality.replace(
        create_ratings_df(spark, ("b", friday(1), 2)), [friday(1), friday(2)]
    )
    quality.append(create_ratings_df(spark, ("c", friday(2), 3)))

    assert_same_rows(
        quality.read(), [initial_rows[0], ("b", friday(1), 2), ("c", friday(2), 3)]
    )
    assert_same_rows(before_df, initial_rows)
    assert_same_rows(quality.read(as_of=1), initial_rows)


def test_failed_overwrite_preserves_existing_rows(spark, store):
    quality = store.table(QUALITY)
    rows = [(f"h{n}", friday(n % 3), n % 6) for n in range(30)]
    quality.append(create_ratings_df(spark, *rows))
    failing_expr = when(col("rating") == 5, raise_error("lost executor")).otherwise(0)
    with pytest.raises(Exception, match="lost executor"):
        quality.replace(quality.read().withColumn("rating", failing_expr))
    assert_same_rows(quality.read(), rows)


def test_commit_can_supersede_recent_or_all_writes(spark, store):
    quality = store.table(QUALITY)
    rows = [(pk, friday(0), 1) for pk in "abc"]
    for row in rows:
        quality.append(create_ratings_df(spark, row))
    quality.commit(quality.stage(create_ratings_df(spark, *rows[1:])), since=2)
    assert_same_rows(quality.read(), rows)
    assert [write.name for write in quality.replaced_writes()] == ["write=2", "write=3"]
    assert not quality.replaced_writes(keep=2)

    quality.replace(quality.read())
    assert_same_rows(quality.read(), rows)
    assert len(quality.read().inputFiles()) == 1 and len(quality.replaced_writes()) == 5


def test_duplicate_write_number_is_rejected(spark, store):
    quality = store.table(QUALITY)
    quality.append(create_ratings_df(spark, ("a", friday(0), 1)), number=1)
    with pytest.raises(FileExistsError):
        quality.append(create_ratings_df(spark, ("a", friday(0), 1)), number=1)
    assert quality.read().count() == 1


def test_overwrite_from_stale_snapshot_conflicts_with_concurrent_append(spark, store):
    rewriter = store.table(QUALITY)
    loader = store.table(QUALITY)
    stale_df = rewriter.read()
    loader.append(create_ratings_df(spark, ("a", friday(0), 1)))
    with pytest.raises(FileExistsError, match="another writer"):
        rewriter.replace(stale_df)

    rewriter.replace(rewriter.read())
    assert store.read(QUALITY).count() == 1


def test_scratch_store_does_not_modify_source_store(spark, store):
    store.table(QUALITY).append(
        create_ratings_df(spark, ("a", friday(0), 1), ("a", friday(1), 1))
    )
    scratch_table = create_scratch_store(spark, store.root.uri, QUALITY).table(QUALITY)
    scratch_table.replace(create_ratings_df(spark, ("b", friday(1), 2)), [friday(1)])

    assert_same_rows(scratch_table.read(), [("a", friday(0), 1), ("b", friday(1), 2)])
    source_df = scan(spark, store.root.uri, QUALITY)
    assert_same_rows(source_df, [("a", friday(0), 1), ("a", friday(1), 1)])


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(5), "test")
    assert df.count() == 5
    assert all(Path(get_shared_folder(spark)).name in file for file in df.inputFiles())


def test_scratch_scope_removes_only_folders_created_by_its_threads(spark):
    unscoped_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        (scoped_folder,) = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "test")
        )
        assert scoped_folder.exists()
    assert unscoped_folder.exists() and not scoped_folder.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_creates_default_shared_folder_once(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[8]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    folders = {get_shared_folder(session), get_shared_folder(session)}
    assert folders == {str(path) for path in tmp_path.iterdir()} and len(folders) == 1
