"""Tests that folder stores commit atomically and that the library deletes only files it created."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from rollcall.files import Folder
from rollcall.jobs.compaction import compact
from rollcall.runtime import (
    collect_control,
    ensure_repeatable,
    shared_folder,
    repartition_small_scan,
    staged,
)
from rollcall.sinks.store import Step, Store
from tests.support import data_files, earlier_run, values


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_changes_become_visible_atomically_on_commit(spark, store):
    store.append("a", spark.range(1))
    with store.transaction() as txn:
        txn.replace("a", spark.range(5, 6))
        txn.append("b", spark.range(2))
        assert values(store.read("a"), "id") == [0]
        assert "b" not in store.snapshot().tables
    assert (values(store.read("a"), "id"), values(store.read("b"), "id")) == (
        [5],
        [0, 1],
    )


def test_failed_write_rolls_back_transaction(spark, store, tmp_path):
    store.append("a", spark.range(1))
    files_before = data_files(tmp_path)
    with pytest.raises(Exception, match="made-up"), store.transaction() as txn:
        txn.replace("a", spark.range(5, 6))
        txn.append(
            "b",
            spark.range(3).selectExpr(
                "if(id < 2, id, raise_error('made-up failure')) AS id"
            ),
        )
    assert values(store.read("a"), "id") == [0]
    assert data_files(tmp_path) == files_before


def test_conflicting_commit_fails_and_preserves_concurrent_write(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as stale_txn:
        stale_txn.append("a", spark.range(1))
        store.append("a", spark.range(7, 8))
    assert values(store.read("a"), "id") == [7]


def test_append_is_idempotent_per_step(spark, store):
    steps = [Step("one", "1"), Step("other", "1"), Step("one", "1"), Step("one", "2")]
    assert [store.append("a", spark.range(2), step) for step in steps] == [2, 2, 0, 2]


def test_snapshot_reflects_latest_commit(store):
    for number in range(1, 21):
        store.note(number=number)
        assert store.snapshot().notes == {"number": number}


def test_replaced_folders_from_current_run_are_deleted(spark, store, tmp_path):
    for end in (4, 2):
        Store(spark, tmp_path / "store").replace("a", spark.range(end))
    assert values(spark.read.parquet(str(tmp_path / "store" / "a")), "id") == [0, 1]
    assert not store.leftovers()


def test_replaced_attachments_are_listed_but_not_deleted(spark, store, tmp_path):
    spark.range(4).write.parquet(str(tmp_path / "given"))
    with store.transaction() as txn:
        txn.define("a", spark.range(0).schema)
        txn.attach("a", tmp_path / "given")
    store.replace("a", spark.range(2))
    assert list(map(local_path, store.leftovers())) == [tmp_path / "given"]
    assert spark.read.parquet(str(tmp_path / "given")).count() == 4


def test_replaced_folders_from_earlier_runs_are_listed_but_not_deleted(
    spark, store, tmp_path
):
    with earlier_run():
        store.append("a", spark.range(4))
    old_folders = {file.parent for file in data_files(tmp_path)}
    store.append("b", spark.range(4))
    store.replace("a", spark.range(2))
    assert set(map(local_path, store.superseded())) == old_folders
    assert all(data_files(folder) for folder in old_folders)


def test_compaction_merges_appended_files(spark, store):
    for start in (0, 4, 8):
        store.append("a", spark.range(start, start + 4, numPartitions=2))
    assert compact(store, "a") == {None: (6, 1)}
    assert values(store.read("a"), "id") == list(range(12))


def test_folder_refuses_to_delete_unmanaged_paths(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(KeyError):
        Folder(spark, tmp_path).take_back("theirs")
    assert (tmp_path / "theirs").exists()


def test_staged_table_uses_shared_folder_and_is_deleted_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        files = [local_path(uri) for uri in staged_df.inputFiles()]
        assert values(staged_df, "id") == [0, 1, 2]
        assert all(
            file.is_relative_to(local_path(shared_folder(spark))) for file in files
        )
    assert not any(file.exists() for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="spark://cluster.example:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_nondeterministic_source_is_evaluated_once(spark):
    df = ensure_repeatable(
        spark.range(3).selectExpr("reflect('java.util.UUID', 'randomUUID') AS value")
    )
    assert values(df, "value") == values(df, "value")


def test_repartition_small_scan_skips_tiny_and_large_inputs(spark):
    tiny_df, small_df, large_df = (
        spark.range(n_bytes // 8, numPartitions=1)
        for n_bytes in (1 << 10, 2 << 20, 1 << 40)
    )
    assert (
        repartition_small_scan(tiny_df) is tiny_df
        and repartition_small_scan(large_df) is large_df
    )
    assert repartition_small_scan(small_df).rdd.getNumPartitions() == 2


def test_collect_control_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 3 control rows"):
        collect_control(spark.range(4), limit=3)
