"""Tests for every snapshot report on a small server fleet, with hand-computed expected values.

All test data is synthetic, including the truncated query plan.
"""

from decimal import Decimal

import pytest

from tallyglass.catalog import JOBS
from tallyglass.plans.telemetry.diagnosis import parse_scanned_tables
from tests.building import ago, write_exports, values

POSTGRES_SNAPSHOT = {
    "instance": "pg",
    "snapshot_ts": ago(),
    "engine": "postgres",
    "database_id": 1,
}
SQLSERVER_SNAPSHOT = POSTGRES_SNAPSHOT | {"instance": "ms", "engine": "sqlserver"}
USER_SESSION = {"is_observer": False, "is_user_process": True, "login_name": "app"}
DOUBLE_SCAN_PLAN_XML = """<Plan xmlns="urn:plans">
    <Op><IndexScan><Object Table="[loans]"/></IndexScan></Op>
    <tablescan><Object Table="[loans]"/></tablescan>
    <TableScan><Object Table="fees"/></TableScan></Plan>"""


def make_row(base_row: dict, columns: str, *field_values) -> dict:
    return base_row | dict(zip(columns.split(), field_values))


def make_statement_rows() -> list[dict]:
    pg_columns = (
        "query_id execution_count total_exec_time shared_blks_hit shared_blks_read"
    )
    mssql_columns = """query_id execution_count total_elapsed_time total_logical_reads query_text plan_handle
        statement_start_offset statement_end_offset last_execution_time"""
    return [
        make_row(POSTGRES_SNAPSHOT, pg_columns, 1, 10, 50.0, 2, 1),
        make_row(POSTGRES_SNAPSHOT, pg_columns, 2, 4, 80.5, 0, 0),
        make_row(
            POSTGRES_SNAPSHOT | {"snapshot_ts": ago(hours=1)},
            pg_columns,
            1,
            4,
            20.0,
            1,
            0,
        ),
        make_row(
            SQLSERVER_SNAPSHOT,
            mssql_columns,
            1,
            6,
            9_000_000,
            20,
            "a;  b\nc",
            "p1",
            4,
            -1,
            ago(minutes=1),
        ),
        make_row(
            SQLSERVER_SNAPSHOT,
            mssql_columns,
            2,
            2,
            5_000_001,
            900,
            "d",
            "p2",
            0,
            0,
            ago(hours=1),
        ),
        make_row(SQLSERVER_SNAPSHOT, mssql_columns, 3, 0, 0, 0, None, None),
    ]


def make_session_rows() -> list[dict]:
    def make_blocked_session(session_id: int, *blocker_ids: int) -> dict:
        tasks = [
            (f"at{session_id}", blocker_id, "LCK_M_X") for blocker_id in blocker_ids
        ]
        return (
            SQLSERVER_SNAPSHOT
            | USER_SESSION
            | {"session_id": session_id, "status": "suspended", "waiting_tasks": tasks}
        )

    pg_columns = "session_id status last_request_start_time wait_event_type waiting_tasks lock_requests"
    request = {"total_elapsed_time": 2500, "blocking_session_id": 1}
    lock = ("at3", "KEY", "k", "X", "WAIT")
    return [
        make_row(
            POSTGRES_SNAPSHOT | USER_SESSION, pg_columns, 1, "active", ago(seconds=9)
        ),
        make_row(
            POSTGRES_SNAPSHOT | USER_SESSION,
            pg_columns,
            2,
            "active",
            ago(seconds=3),
            "Lock",
            [("at3", 1, None)],
            [lock],
        ),
        make_row(POSTGRES_SNAPSHOT | USER_SESSION, pg_columns, 3, "idle", ago(hours=1)),
        make_row(
            SQLSERVER_SNAPSHOT | USER_SESSION,
            "session_id status cpu_time open_transaction_count",
            1,
            "sleeping",
            70,
            1,
        ),
        make_blocked_session(3, 1, 2)
        | {
            "cpu_time": 90,
            "request": request,
            "query_text": "q",
            "lock_requests": [lock],
        },
        *(
            make_blocked_session(*ids) | {"is_user_process": False}
            for ids in [(4, 3), (5, 6), (6, 5), (7, 6)]
        ),
    ]


def server() -> dict:
    buffer_manager = "SQL:Buffer Manager "
    return SQLSERVER_SNAPSHOT | {
        "database_names": [(1, "credit")],
        "wait_stats": [
            ("WRITELOG", 3000, 7),
            ("LCK_M_X", 1000, 0),
            ("SLEEP_TASK", 9000, 1),
        ],
        "perf_counters": [
            (buffer_manager, "Buffer cache hit ratio ", "", 1, 45),
            (buffer_manager, "Buffer cache hit ratio base", "", 1, 50),
            ("SQL:Locks", "Number of Deadlocks/sec", "_Total", 1, 3),
        ],
        "buffer_pages": [(1, 1), (9, 1), (1, 2), (8, 1)],
        "cached_plans": [
            ("p1", 6, 1536, DOUBLE_SCAN_PLAN_XML, "a"),
            ("p2", 2, 1, "<Plan><Seek", "d"),
        ],
    }


def tables() -> list[dict]:
    pg_columns = """object_id table_name seq_tup_read n_live_tup n_dead_tup heap_blks_hit heap_blks_read
        table_bytes total_bytes index_list"""
    mssql_columns = "object_id table_name missing_indexes index_list index_usage"
    pg_indexes = [
        (n, name, None, 0, 2048, None, None)
        for n, name in enumerate(["a_pkey", "a_day"])
    ]
    mssql_indexes = [
        (n, f"ix{n}", "NONCLUSTERED", None, None, 30.0 * n, 1001) for n in (0, 1)
    ]
    missing_indexes = [
        (1, "[a], [b]", None, None, 2, 1, 2.0, 50.5),
        (2, None, "[c]", "[d]", 10, 0, 4.0, 20.0),
    ]
    user_table = {"schema_name": "s", "is_user_table": True}
    return [
        make_row(
            POSTGRES_SNAPSHOT | user_table,
            pg_columns,
            1,
            "a",
            5,
            3,
            1,
            9,
            1,
            8192,
            20_480,
            pg_indexes,
        ),
        make_row(
            POSTGRES_SNAPSHOT | user_table,
            pg_columns,
            2,
            "b",
            70,
            0,
            4,
            6,
            4,
            100,
            100,
            [],
        ),
        make_row(
            SQLSERVER_SNAPSHOT | user_table,
            mssql_columns,
            1,
            "loans",
            missing_indexes,
            mssql_indexes,
            [(0, 0, 0, 0, 8), (1, 1, 0, 0, 0)],
        ),
        make_row(
            SQLSERVER_SNAPSHOT | user_table | {"snapshot_ts": ago(hours=1)},
            mssql_columns,
            2,
            "dropped",
            [(3, "[a]", None, None, 1, 0, 1.0, 0.0)],
        ),
    ]


# Report name -> (subset of columns to compare, all expected rows).
EXPECTED = {
    "top_statements": (
        "rank query_id total_ms cache_hit_pct",
        [(1, 2, 80.5, None), (2, 1, 50, Decimal("66.67")), (1, 1, 20, 100)],
    ),
    "slowest_by_total": (
        "scope rank query_id total_sec avg_ms",
        [("all", 1, 1, 9, 1500), ("all", 2, 2, 5, 2500), ("last_hour", 1, 1, 9, 1500)],
    ),
    "slowest_by_mean": ("rank query_id avg_ms", [(1, 1, 1500)]),
    "heaviest_io": ("rank query_id avg_logical_reads", [(1, 2, 450), (2, 1, 3)]),
    "statement_metrics": (
        "rank query_text avg_elapsed_time_us db_name",
        [(1, "d", 2_500_000, "credit"), (2, "b c", 1_500_000, "credit")],
    ),
    "statement_interval_load": (
        "query_id calls elapsed_ms avg_ms calls_per_minute",
        [(1, 6, 30, 5, 0.1)],
    ),
    "scanning_plans": ("plan_handle exec_count size_kb total_sec", [("p1", 6, 1.5, 9)]),
    "slow_query_diagnosis": (
        "rank query_id has_plan table_name scans index_handle improvement",
        [
            (1, 2, False, None, 0, None, None),
            (2, 1, True, "loans", 2, 2, 800),
            (2, 1, True, "fees", 1, None, None),
        ],
    ),
    "active_sessions": (
        "rank session_id blocked_by duration_ms",
        [(1, 1, [], 9000), (2, 2, [1], 3000)],
    ),
    "connection_counts": ("status connections", [("active", 2), ("idle", 1)]),
    "user_sessions": ("rank session_id", [(1, 3), (2, 1)]),
    "sessions_by_status": ("status count", [("sleeping", 1), ("suspended", 1)]),
    "running_requests": ("session_id elapsed_sec blocking_session_id", [(3, 2.5, 1)]),
    "lock_waiters": (
        "session_id request_mode granted blocked_by",
        [(2, "X", False, [1])],
    ),
    "blocked_sessions": (
        "blocked_session blocking_session resource_type",
        [(3, 1, "KEY"), (3, 2, "KEY")],
    ),
    "blocking_chains": (
        "session_id direct_blockers root_session_id depth",
        [
            (2, 1, 1, 1),
            (3, 2, 1, 1),
            (4, 1, 1, 2),
            *((n, 1, None, None) for n in (5, 6, 7)),
        ],
    ),
    "head_blockers": (
        "instance session_id direct_waiters sessions_blocked status",
        [("pg", 1, 1, 1, "active"), ("ms", 1, 1, 2, "sleeping"), ("ms", 2, 1, 2, None)],
    ),
    "deadlock_cycles": ("members stuck_behind", [([5, 6], 1)]),
    "server_health": (
        "user_connections open_transactions blocked_requests waiting_tasks lock_waits deadlocks",
        [(2, 1, 1, 6, 6, 3)],
    ),
    "server_counters": ("label value", [("Buffer Cache Hit Ratio", 45)]),
    "buffer_hit_ratio": ("object_name hit_ratio", [("SQL:Buffer Manager", 90)]),
    "buffer_pool_usage": (
        "db_name usage_kb",
        [("credit", 16), ("ResourceDB", 8), ("ResourceDB", 8)],
    ),
    "top_waits": ("wait_type wait_time_sec avg_wait_ms", [("WRITELOG", 3, 428)]),
    "wait_share": ("rank wait_type pct", [(1, "WRITELOG", 75), (2, "LCK_M_X", 25)]),
    "wait_metrics": (
        "rank wait_type avg_wait_ms",
        [(1, "WRITELOG", 428), (2, "LCK_M_X", 0)],
    ),
    "table_scan_health": (
        "rank full_name dead_pct",
        [(1, "s.b", None), (2, "s.a", Decimal("33.33"))],
    ),
    "table_cache_hit": (
        "rank full_name cache_hit_pct server_hit_ratio",
        [(1, "s.b", 60, 0.75), (2, "s.a", 90, 0.75)],
    ),
    "overall_cache_hit": ("instance hit_ratio", [("pg", 0.75)]),
    "table_sizes": (
        "rank total_size table_size index_size",
        [(1, "20 kB", "8192 bytes", "12 kB"), (2, "100 bytes", "100 bytes", "0 bytes")],
    ),
    "unscanned_indexes": ("index_name index_size", [("a_day", "2048 bytes")]),
    "unused_indexes": ("index_name user_updates", [("ix0", 8)]),
    "fragmented_indexes": ("index_name avg_fragmentation_in_percent", [("ix1", 30)]),
    "missing_index_advice": (
        "rank improvement clean_name",
        [(1, 800, "IX_loans_"), (2, 303, "IX_loans_a_b"), (1, 0, "IX_dropped_a")],
    ),
    "missing_index_impact": (
        "rank db_name avg_user_impact user_seeks",
        [(1, "credit", 50, 2), (2, "credit", 20, 10)],
    ),
    "index_recommendations": (
        "instance db_name table_name improvement",
        [("ms", "credit", "loans", 303), ("ms", "credit", "loans", 800)],
    ),
}


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory) -> str:
    """Write the snapshot exports with every row duplicated, to exercise deduplication."""
    return write_exports(
        tmp_path_factory.mktemp("fleet"),
        statement_stats=make_statement_rows() * 2,
        session_stats=make_session_rows() * 2,
        server_stats=[server()] * 2,
        table_stats=tables() * 2,
    )


def test_every_snapshot_report_has_expected_values():
    assert EXPECTED.keys() == {
        name
        for name, job in JOBS.items()
        if job.__module__.endswith("telemetry.reports")
    }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_values(spark, fleet, name):
    columns, expected = EXPECTED[name]
    actual = values(JOBS[name](spark, fleet), *columns.split())
    assert len(actual) == len(expected)
    assert all(actual.count(row) == expected.count(row) for row in expected), actual


def test_index_recommendation_is_complete_create_index_statement(spark, fleet):
    recommendations_df = JOBS["index_recommendations"](spark, fleet)
    ((statement,),) = values(
        recommendations_df.filter("improvement = 800"), "statement"
    )
    assert statement.startswith("CREATE NONCLUSTERED INDEX [IX_loans_")
    assert statement.endswith("] ON [s].[loans] ([c]) INCLUDE ([d])")


@pytest.mark.parametrize(
    ("plan", "expected"),
    [
        (None, None),
        ("<a/><b/>", None),
        ('<?xml version="1.0" encoding="utf-16"?><!-- <TableScan/> --><a/>', []),
        ('<TableScan><Object/><Object Table="[second]"/></TableScan>', []),
        ('<TableScan><Deeper><Object Table="[t]"/></Deeper></TableScan>', []),
        (
            '<p:IndexScan xmlns:p="urn:p"><Other/><p:Object Table="[a]]b]"/></p:IndexScan>',
            [("a]]b", 1)],
        ),
        (
            "<a>" * 5000
            + '<TableScan><Object Table="[t"/></TableScan>'
            + "</a>" * 5000,
            [("[t", 1)],
        ),
    ],
    ids=range(7),
)
def test_parse_scanned_tables_edge_cases(plan, expected):
    assert parse_scanned_tables(plan) == expected
