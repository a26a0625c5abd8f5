"""Tests that streaming jobs match their batch equivalents across micro-batch boundaries and restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from time import monotonic, sleep

import pytest

from tallyglass.catalog import JOBS
from tallyglass.functions.times import SECOND
from tallyglass.sources.exports import SchemaMismatchError
from tallyglass.sources.store import Store
from tallyglass.streaming.metrics import stream_counter_rate, stream_metric_windows
from tallyglass.streaming.runner import TriggerConfig
from tests.building import ago, make_arrow_table, write_exports, values
from tests.comparison import REFERENCE_SQL, assert_table_equal, run_sql

STREAMED_TABLES = {
    "stream_intake": ["service_requests"],
    "stream_decisions": ["credit_proposals"],
    "stream_status_board": ["service_requests"],
    "stream_rolling_report": ["credit_proposals"],
    "stream_inventory": ["service_requests"],
    "stream_metric_windows": ["metric_samples"],
    "stream_counter_rate": ["metric_samples"],
    "stream_trace_correlation": ["query_samples", "trace_spans"],
}
ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)


def get_static_tables(tables: dict, job_name: str) -> dict:
    return {
        table: rows
        for table, rows in tables.items()
        if table not in STREAMED_TABLES[job_name]
    }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_unaffected_by_late_data_duplicates_and_restarts(
    spark, awkward_rows, tmp_path, target, stopped, name
):
    source = write_exports(tmp_path, **get_static_tables(awkward_rows, name))

    def write_shards_and_run(*shards: int):
        for shard in shards:
            write_exports(
                tmp_path,
                **{t: awkward_rows[t][shard::4] for t in STREAMED_TABLES[name]},
            )
        return JOBS[name](spark, source, target, pace=ONE_FILE_PER_BATCH)

    with stopped(version=1, published=True):
        write_shards_and_run(0)
    with stopped(version=3):
        write_shards_and_run(1, 2)
    actual = write_shards_and_run(3).toArrow()
    expected = run_sql(REFERENCE_SQL[name], source)

    if name == "stream_intake":
        # ID assignment depends on micro-batch boundaries, but the overall set of IDs is the same.
        assert actual["proposal_id"].sort() == expected["proposal_id"].sort()
        actual = actual.drop(["proposal_id"])
        expected = expected.drop(["proposal_id"])
    if name == "stream_decisions":
        stored_ids = values(Store(spark, target).read("credit_analysis"), "analysis_id")
        exported_ids = sorted(
            awkward_rows["credit_analysis"]["analysis_id"].to_pylist()
        )
        new_ids = range(exported_ids[-1] + 1, exported_ids[-1] + 1 + expected.num_rows)
        assert sorted(stored_ids) == list(zip([*exported_ids, *new_ids]))
    assert_table_equal(actual, expected)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_starts_on_empty_source_directory(spark, awkward_rows, tmp_path, name):
    source = write_exports(tmp_path, **get_static_tables(awkward_rows, name))
    for table in STREAMED_TABLES[name]:
        (tmp_path / f"{table}.parquet").mkdir()
    actual = JOBS[name](spark, source).toArrow()
    write_exports(tmp_path, **dict.fromkeys(STREAMED_TABLES[name], []))
    assert_table_equal(actual, run_sql(REFERENCE_SQL[name], source))


def test_stream_rejects_export_with_missing_columns(spark, tmp_path):
    source = write_exports(
        tmp_path, metric_samples=make_arrow_table("instance string", [("a",)])
    )
    with pytest.raises(SchemaMismatchError):
        stream_metric_windows(spark, source)


def test_late_counter_point_reads_only_its_time_bucket(spark, tmp_path, target):
    def make_point(hours: int, seconds: int, value: float) -> tuple:
        return ("a", "m_total", [], ago(hours=hours, minutes=5, seconds=seconds), value)

    write_exports(
        tmp_path, metric_samples=[make_point(hours, 20, 0.0) for hours in (0, 1, 2)]
    )
    stream_counter_rate(spark, str(tmp_path), target)
    # Corrupt the middle hour's file so that any attempt to read it fails.
    sorted(Path(target).glob("counter_points/*/*/*.parquet"))[1].write_bytes(
        b"unreadable"
    )
    write_exports(
        tmp_path, metric_samples=[make_point(0, 10, 30.0), make_point(2, 10, 50.0)]
    )
    rates_df = stream_counter_rate(spark, str(tmp_path), target)
    assert sorted(values(rates_df, "rate")) == [(3.0,), (3.0,), (5.0,), (5.0,)]


@pytest.mark.parametrize("name", ["stream_inventory", "stream_trace_correlation"])
def test_history_is_stored_in_tables_instead_of_state_store(
    spark, awkward, target, name
):
    JOBS[name](spark, awkward, target)
    assert not list(Path(target).glob("_checkpoints/*/state"))


def test_processing_time_trigger_commits_as_files_arrive(spark, tmp_path, target):
    def wait_for_version(version: int) -> None:
        deadline = monotonic() + 120
        while Store(spark, target).version < version and not stream_future.done():
            assert monotonic() < deadline
            sleep(0.2)

    source = write_exports(tmp_path, metric_samples=[("a", "m", [], ago(), 1.0)])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_metric_windows,
            spark,
            source,
            target,
            pace=TriggerConfig(every=SECOND),
        )
        try:
            wait_for_version(1)
            write_exports(tmp_path, metric_samples=[("a", "m", [], ago(), 5.0)])
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    stored_df = Store(spark, target).read("metric_windows")
    assert values(stored_df, "min_value", "max_value") == [(1.0, 5.0)]


@pytest.mark.parametrize("batches", [1, 2])
def test_stream_rejects_store_with_missing_checkpoint(spark, tmp_path, target, batches):
    for _ in range(batches):
        source = write_exports(tmp_path, metric_samples=[("a", "m", [], ago(), 1.0)])
    stream_metric_windows(spark, source, target, pace=ONE_FILE_PER_BATCH)
    target_copy = shutil.copytree(
        target, tmp_path / "copy", ignore=shutil.ignore_patterns("_checkpoints")
    )
    with pytest.raises(Exception, match="checkpoint"):
        stream_metric_windows(spark, source, str(target_copy))
