"""Tests for the table store, export readers and scratch storage."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from tallyglass import scratch
from tallyglass.catalog import JOBS
from tallyglass.sources.exports import SchemaMismatchError, read_checked, read_table
from tallyglass.sources.store import Store
from tallyglass.sources.tables import read_tables
from tests.building import (
    make_arrow_table,
    collect_by_key,
    write_exports,
    make_df,
    values,
)
from tests.comparison import assert_table_equal


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, "key int, value string", pairs)


def contents(store: Store, table_name: str = "t") -> dict:
    return collect_by_key(store.read(table_name), "key", "value")


def test_upsert_replaces_rows_and_keeps_earlier_versions_readable(spark, target, rows):
    store = Store(spark, target, opening={"t": rows((1, "a"), (None, "b"))})
    with store.change() as txn:
        txn.upsert("t", rows((None, "c"), (2, "d")), ["key"])
    with store.change() as txn:
        txn.append_new("t", rows((1, "ignored"), (3, "e")), ["key"])
        txn.upsert("t", rows((2, None)), ["key"])

    assert contents(Store(spark, target)) == {1: "a", None: "c", 2: None, 3: "e"}
    assert contents(Store(spark, target, version=1)) == {1: "a", None: "c", 2: "d"}


def test_nothing_is_committed_if_any_write_fails(spark, target, rows):
    store = Store(spark, target)
    store.publish("t", rows((1, "before")))
    with pytest.raises(Exception, match="lost"), store.change() as txn:
        txn.replace("t", rows((1, "after")))
        txn.replace("other", spark.range(3).filter(raise_error("lost").isNull()))
        txn.mark("input", 1)

    for reader in (store, Store(spark, target)):
        assert (reader.tables, reader.mark("input"), contents(reader)) == (
            ["t"],
            None,
            {1: "before"},
        )


def test_commit_from_stale_writer_is_rejected(spark, target, rows):
    first_writer = Store(spark, target)
    stale_writer = Store(spark, target)
    first_writer.publish("t", rows((1, "first")))
    with pytest.raises(FileExistsError):
        stale_writer.publish("t", rows((1, "second")))
    assert contents(Store(spark, target)) == {1: "first"}


def test_finds_latest_version_after_older_manifests_expire(spark, tmp_path, rows):
    store = Store(spark, tmp_path / "store")
    for value in "abc":
        store.publish("t", rows((1, value)))
    ignore_expired = shutil.ignore_patterns("*1.json", "*2.json")
    pruned_root = shutil.copytree(
        store.root, tmp_path / "pruned", ignore=ignore_expired
    )
    assert contents(Store(spark, pruned_root)) == {1: "c"}


def test_append_rejects_mismatched_schema(spark, target, rows):
    store = Store(spark, target)
    store.publish("t", rows((1, "a")))
    with pytest.raises(TypeError), store.change() as txn:
        txn.append("t", rows((2, "b")).withColumn("key", col("key").cast("bigint")))


def test_compaction_preserves_rows(spark, target, rows):
    rng = random.Random(0)
    store, expected = Store(spark, target), {}
    for batch_id in range(11):
        updates = {key: str(batch_id) for key in rng.sample(range(8), 3)}
        expected |= updates
        with store.change() as txn:
            txn.upsert("t", rows(*updates.items()), ["key"])
        store.merge_small_parts(at=2)
        assert contents(Store(spark, target)) == expected

    def count_parts() -> int:
        return len({Path(file).parent for file in store.read("t").inputFiles()})

    assert count_parts() == (11).bit_count()
    store.compact("t")
    assert (count_parts(), contents(store)) == (1, expected)


def test_upserts_are_compacted_only_above_size_threshold(spark, target, rows):
    store = Store(spark, target, opening={"t": rows((1, "a"), (2, "b"))})
    with store.change() as txn:
        txn.upsert("t", rows((2, "c")), ["key"])
    store.fold_large_upserts()
    assert store.version == 1
    store.fold_large_upserts(above=10)
    assert store.single_folder("t") and contents(store) == {1: "a", 2: "c"}


def test_last_id_scans_each_part_only_once(spark, target):
    store, last_ids = Store(spark, target), []
    for log_id in (-7, 5, 3, 9):
        with store.change() as txn:
            last_ids += values(
                spark.range(1).select(txn.last_id("audit_log").alias("last"))
            )
            # Corrupt the existing parts so that any attempt to rescan them fails.
            for file in Path(target).glob("audit_log/*/*.parquet"):
                file.write_bytes(b"unreadable")
            txn.append("audit_log", make_df(spark, "audit_log", [(log_id,)]))
    assert last_ids == [(0,), (-7,), (5,), (5,)]


def test_partitioning_preserves_values_that_are_invalid_directory_names(
    spark, awkward, target
):
    proposals_df = read_table(spark, awkward, "credit_proposals")
    Store(spark, target).publish("credit_proposals", proposals_df)
    (stored_df,) = read_tables(spark, target, "credit_proposals")
    assert_table_equal(stored_df.toArrow(), proposals_df.toArrow())
    assert list(Path(target).glob("credit_proposals/*/folder=PENDING"))


def test_read_checked_rejects_mismatched_schema(spark, tmp_path):
    source = write_exports(
        tmp_path,
        inventory=make_arrow_table("product_id bigint, stock string", [(1, "2")]),
    )
    with pytest.raises(
        SchemaMismatchError, match="stock should be int.*last_updated.*missing"
    ):
        read_checked(spark, source, "inventory")


def test_materialize_writes_to_shared_dir(spark, rows):
    materialized_df = scratch.materialize(rows((1, "a")))
    shared_dir = scratch.get_shared_dir(spark)
    assert all(
        shared_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert values(materialized_df) == [(1, "a")]


@pytest.mark.parametrize(
    "name",
    ["blocking_chains", "head_blockers", "deadlock_cycles", "service_call_paths"],
)
def test_cluster_requires_checkpoint_dir_even_for_small_input(
    spark, tmp_path, monkeypatch, name
):
    source = write_exports(tmp_path, session_stats=[], trace_spans=[])
    monkeypatch.setattr(spark.conf, "get", {"spark.master": "yarn"}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        JOBS[name](spark, source)
