"""Test that results are published atomically and files from earlier runs are never deleted."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loanrisk.runtime.workspace import materialize, scratch_scope, get_shared_folder
from loanrisk.sources import store as store_module
from loanrisk.sources.store import Store
from tests.support import to_sorted_rows


def test_republish_replaces_only_given_tables(spark, tmp_path):
    Store(spark, str(tmp_path)).publish(first=spark.range(3), second=spark.range(1))
    published = Store(spark, str(tmp_path)).publish(first=spark.range(5, 7))
    assert (
        to_sorted_rows(published.read("first")),
        to_sorted_rows(published.read("second")),
    ) == ([(5,), (6,)], [(0,)])


def test_failed_update_leaves_existing_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish(first=spark.range(1), second=spark.range(1))
    with pytest.raises(PySparkException, match="lost"), store.update() as txn:
        txn.replace("first", spark.range(9))
        txn.replace("second", spark.range(9).where(F.raise_error("lost").isNull()))
    assert (
        to_sorted_rows(store.read("first"))
        == to_sorted_rows(store.read("second"))
        == [(0,)]
    )


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), Store(
        spark, str(tmp_path)
    ).update() as stale_txn:
        stale_txn.replace("table", spark.range(9))
        Store(spark, str(tmp_path)).publish(table=spark.range(1))
    assert to_sorted_rows(Store(spark, str(tmp_path)).read("table")) == [(0,)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "nowhere")).read("table")


def test_cleanup_removes_only_superseded_parts_from_same_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "KEPT_VERSIONS", 1)
    Store(spark, str(tmp_path)).publish(table=spark.range(1))
    store = Store(spark, str(tmp_path))
    store.publish(steady=spark.range(1))
    for n_rows in range(3):
        store.publish(table=spark.range(n_rows))
    assert sorted(
        part.name.split("-")[0] for part in (tmp_path / "table").iterdir()
    ) == ["1", "4", "5"]
    assert (store.read("table").count(), store.read("steady").count()) == (2, 1)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert materialize(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
