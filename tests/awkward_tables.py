"""Generate a full set of edge-case exports that still satisfy the tables' constraints.

Values are drawn from short lists of boundary cases, so ties are common. Each table is skewed
towards one hot key, and every nullable field is sometimes null. All data, including the tax IDs,
the SQL and the malformed JSON, is synthetic.
"""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa

from tallyglass.plans.metrics.thresholds import ALERT_RULES, GAUGE_SCALES
from tests.building import ago, make_arrow_table

NAN = float("nan")
LONG_TEXT = "  SELECT '🙂é' \r\n\tFROM t " * 30
COUNTER_VALUES = (
    0,
    0,
    1,
    2,
    3,
    5,
    6,
    1000,
    1001,
    4995,
    5000,
    10239,
    10240,
    10485247,
    2**40,
    2**62,
    -7,
)
TIMESTAMPS = (
    *(ago(days=days) for days in (0, 1, 14, 30, 45, -2)),
    *(ago(days=days, microseconds=1) for days in (0, 1, 30)),
    ago(hours=1),
    ago(minutes=59, microseconds=1500),
    datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc),
    datetime(2023, 11, 5, 4, 0, tzinfo=timezone.utc),
)
AMOUNTS = tuple(
    map(
        Decimal,
        (
            "0",
            "0.01",
            "-0.03",
            "10000",
            "10000.01",
            "40000",
            "40000.01",
            "9999999999.99",
        ),
    )
)
SCORES = (299, 300, 399, 400, 500, 501, 599, 600, 601, 700, 701, 800, 801, 850, -3)
STATUSES = ("PENDING",) * 3 + ("APPROVED",) * 3 + ("ANALYZING", "REJECTED", "DISBURSED")
INVALID_STATUSES = ("", "PENDING ", "approved", "a/b=é%20", "S" * 300)
PROPOSAL_TYPES = ("PERSONAL", "VEHICLE", "VEHICLE ", "", "é" * 50, "é" * 51)
AMOUNT_STRINGS = (
    *(
        "100",
        " 12.345 ",
        "-0.005",
        "9999999999.994",
        "0" * 50 + "7",
        "1." + "4" + "9" * 60,
    )
    * 3,
    *(
        "9999999999.995",
        "",
        "1e3",
        "+5",
        ".5",
        "5.",
        "1,5",
        "\t5",
        "5\n",
        "٥",
        "9" * 45,
    ),
)
JSON_DOCUMENTS = (
    *(
        "",
        " ",
        "null",
        "13",
        '"text"',
        "[]",
        "{} {}",
        "1,2",
        "NaN",
        "[1,]",
        "{'reason': 'x'}",
    ),
    '{"reason": "cut',
    '[{"reason": "in a list"}]',
    '{"reason": 13, "before": ["A"], "after": {"status": null}, "fields": "[1]"}',
    '{"Reason": "x", "before": "{\\"status\\": \\"A\\"}", "fields": [[1, 2], null, {}]}',
    ' {"reason" :"a","reason":"_\\u00e7\\n\\"\\ud83d\\ude42", "fields": [ ]}\n',
    '{"before": {"status": "A", "status": ""}, "after": {"status": "B"}, "after": 1}',
)
STATEMENTS = (
    *("SELECT 1",) * 4,
    "  select t1.c2, $1, @p2, 3.14.15, 7x, é9 \x0b FROM t\r\n",
    "UPDATE t SET a = 'it''s /* no */ 5', b = '' WHERE c = 'open",
    "SELECT 'a''b",
    "",
    LONG_TEXT,
)
SQL_COMMENTS = (
    "",
    "/*ddtid='{trace}',ddsid='{span}'*/",
    "/*ddtid='{trace}',ddsid='{span}'*/",
    "\n /*ddps='a,ddpv=',\n dde='',ddps='b,c', ddsid='{span}',ddtid='{trace}'*/ /*dde='x'*/",
    "/*ddtid='9',DDSID='9',ddtag='env:lab',traceparent='00-{trace}-{span}-01'*/",
    "/*xddps='no',dddbs='db',ddtag='team:x',traceparent='00-{trace}-{span}-01-'*/",
    "/*ddtid='{trace}',ddsid='{span}'",
    "/**/",
)
WAIT_TYPES = (
    "LCK_M_X",
    "lck_m_s",
    "WRITELOG",
    "sleep_task",
    "Xe_Timer",
    "WAITFOR",
    "é",
    "Z",
    "a",
)
COUNTER_NAMES = (
    *("CPU usage %  ", "cpu usage %", "Batch Requests/sec ", "Page life expectancy"),
    *(
        "Buffer cache hit ratio  ",
        "BUFFER CACHE HIT RATIO BASE",
        "Number of Deadlocks/sec",
    ),
)
LABEL_SETS = (
    [],
    [("status", "running"), ("db_name", "a")],
    [("db_name", "a"), ("status", "running")],
    [("db_name", "a,status=running")],
    [
        ("database_status", "online"),
        ("env", "prod"),
        ("wait_type", "{x}"),
        ("query_text", ""),
    ],
    [
        ("database_status", "online"),
        ("host_name", "h"),
        ("wait_type", "{x}"),
        ("query_text", ""),
    ],
)
METRICS = (
    *sorted({*GAUGE_SCALES, *(rule.metric for rule in ALERT_RULES)}),
    *(
        "sqlserver_sessions_count",
        "sqlserver.sessions.count",
        "sqlserver_database_count",
        "a/é",
    ),
    *("sqlserver_os_wait_duration_seconds_total",) * 6,
)


def generate_edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    """Generate every export table, with its rows in random order."""
    generator = _RowGenerator(seed)
    tables = (
        generator.credit()
        | generator.orders()
        | generator.snapshots()
        | generator.events()
    )
    return {
        name: make_arrow_table(name, generator.sample(rows, len(rows)))
        for name, rows in tables.items()
    }


class _RowGenerator(random.Random):
    def maybe(self, *choices):
        return None if self.random() < 0.12 else self.choice(choices)

    def key(self, low: int, high: int) -> int:
        return 1 if self.random() < 0.35 else self.randint(low, high)

    def counters(self, *names: str) -> dict:
        return {name: self.maybe(*COUNTER_VALUES) for name in names}

    def entries(self, max_length: int, make_entry) -> list | None:
        return self.maybe([make_entry(i) for i in range(self.randint(0, max_length))])

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)

    def credit(self) -> dict:
        return {
            "credit_customers": [self.customer(number) for number in range(-2, 120)],
            "credit_proposals": [self.proposal(number) for number in range(-5, 900)],
            "credit_analysis": [self.analysis(number) for number in range(700)],
            "service_requests": self.with_copies(
                [self.request(number) for number in range(2500)]
            ),
        }

    def customer(self, number: int) -> dict:
        return {
            "customer_id": number,
            "cpf": f"{number:011d}" + self.choice(["", "", "", " "]),
            "full_name": self.choice(["Ana", "", "é" * 201]),
            "email": self.maybe("a@example.com", "x" * 101),
            "credit_score": self.maybe(*SCORES),
            "monthly_income": self.maybe(*AMOUNTS),
        }

    def proposal(self, number: int) -> dict:
        return {
            "proposal_id": number,
            "customer_id": self.key(-2, 140),
            "requested_amount": self.choice(AMOUNTS),
            "approved_amount": self.maybe(None, *AMOUNTS),
            "installment_count": self.maybe(0, 12, -1),
            "status": self.choice(STATUSES * 3 + INVALID_STATUSES),
            "proposal_type": self.maybe(*PROPOSAL_TYPES),
            **{
                name: self.maybe(*TIMESTAMPS)
                for name in ("created_at", "updated_at", "analyzed_at")
            },
            "analyzed_by": self.maybe("", "desk  ", "🙂" * 101),
            "service_id": self.maybe(1, 2, 4, 9),
            "risk_score": self.maybe(*SCORES),
        }

    def analysis(self, number: int) -> dict:
        return {
            "analysis_id": number * 3,
            "proposal_id": self.key(-5, 1000),
            "analysis_type": self.maybe("AUTO", "MANUAL", "x" * 51),
            "score": self.maybe(*SCORES, 2**31 - 1),
            "risk_level": self.maybe("LOW", "HIGH"),
            "recommendation": self.maybe("APPROVE", "APPROVED", "REJECT"),
            "processing_time_ms": self.maybe(1, 2, -9, 2**31 - 1),
        }

    def request(self, number: int) -> dict:
        operations = (
            "proposal.create",
            "customer.create",
            "customer.lookup",
            "inventory.update",
        )
        return {
            "request_id": number,
            "operation": self.choice(
                (*operations, *["proposal.update"] * 5, "Proposal.Create")
            ),
            "requested_at": self.choice(TIMESTAMPS),
            "customer_id": self.maybe(self.key(-2, 140)),
            "proposal_id": self.maybe(1, self.key(870, 910)),
            "product_id": self.maybe(self.key(0, 40)),
            "cpf": self.maybe(
                f"{self.key(90, 200):011d}" + self.choice(["", "", "", " "])
            ),
            "full_name": self.maybe("Bia", "", "é" * 200, "é" * 201),
            "email": self.maybe("b@example.com", "x" * 100, "x" * 101),
            "amount": self.maybe(*AMOUNT_STRINGS),
            "installment_count": self.maybe(12),
            "proposal_type": self.maybe(*PROPOSAL_TYPES),
            "expected_status": self.maybe(*STATUSES, ""),
            "new_status": self.maybe(*STATUSES, "", "NEW"),
            "quantity": self.maybe(0, 5, -3, 2**31 - 1),
            "changes": self.maybe(*JSON_DOCUMENTS),
        }

    def orders(self) -> dict:
        order_dates = [
            datetime(2000, 8, 2) + timedelta(days) for days in (-1, 0, 1e-6, 1, 900)
        ]
        prices = (0.0, -1.5, 1.005, 2.675, 50.0, 50000.0, 50000.01, 250000.0, 3e5)
        line_items = [
            {
                "l_orderkey": self.key(0, 220),
                "l_partkey": self.maybe(self.key(0, 25)),
                "l_linenumber": self.maybe(1, 2),
                "l_quantity": self.maybe(0.0, 1.0, 2.5, -1.0),
                "l_extendedprice": self.maybe(*prices),
            }
            for _ in range(600)
        ]
        orders = [
            (
                n,
                self.maybe(self.key(0, 30)),
                self.maybe("O", "F", ""),
                self.maybe(*prices),
                order_date,
            )
            for n, order_date in enumerate(self.maybe(*order_dates) for _ in range(200))
        ]
        return {
            "orders": orders,
            "lineitem": self.with_copies(line_items),
            "part": [(number, self.maybe(1, 7)) for number in range(20)],
            "inventory": [
                (number, self.choice((-1, 0, 99, 100)), self.choice(TIMESTAMPS))
                for number in range(35)
            ],
        }

    def snapshots(self) -> dict:
        snapshot_keys = [
            {"instance": instance, "snapshot_ts": ago(hours=hours, microseconds=hours)}
            for instance in ("a", "b", "é")
            for hours in (0, 1, 5)
        ]

        def make_snapshot_rows(make_row) -> list:
            rows = [
                key
                | {"engine": self.choice(("postgres", "sqlserver"))}
                | make_row(number, size)
                for key, size in zip(
                    snapshot_keys, [150] + [self.randint(0, 25) for _ in snapshot_keys]
                )
                for number in range(size)
                if self.random() < 0.9
            ]
            return self.with_copies(rows)

        return {
            "statement_stats": make_snapshot_rows(self.statement),
            "session_stats": make_snapshot_rows(self.session),
            "table_stats": make_snapshot_rows(self.table),
            "server_stats": self.with_copies(
                [key | self.server() for key in snapshot_keys[:-1]]
            ),
        }

    def statement(self, number: int, _: int) -> dict:
        exec_times = (0.0, 1.005, 2.675, 0.125, -0.005, 1e15, 1e25, NAN, float("inf"))
        return {
            "query_id": number,
            "database_id": self.maybe(0, 1, 2, 9),
            "query_text": self.maybe("", " a🙂b\r\n", LONG_TEXT),
            "execution_count": self.choice(COUNTER_VALUES[:-2]),
            **{
                f"{stat}_exec_time": self.maybe(*exec_times)
                for stat in ("total", "mean", "stddev")
            },
            "plan_handle": self.maybe(f"p{self.key(0, 9)}"),
            **self.counters("row_count", "shared_blks_hit", "shared_blks_read"),
            **self.counters(
                "total_elapsed_time", "max_elapsed_time", "total_worker_time"
            ),
            **self.counters(
                "total_logical_reads", "total_physical_reads", "total_logical_writes"
            ),
            "statement_start_offset": self.maybe(0, 0, 3, 8, 22, -2, 9000),
            "statement_end_offset": self.maybe(-1, -1, 0, 2, 20, 400, -2, 2**31 - 1),
            "last_execution_time": self.maybe(*TIMESTAMPS),
        }

    def session(self, number: int, num_sessions: int) -> dict:
        def make_waiting_task(_: int) -> tuple | None:
            blocker_id = self.maybe(
                number - 1, number, number + 1, self.randint(-1, num_sessions + 3)
            )
            return self.maybe(
                (
                    self.maybe("x", f"x{self.key(0, 60)}"),
                    blocker_id,
                    self.maybe(*WAIT_TYPES),
                )
            )

        def make_lock_request(_: int) -> tuple | None:
            status = self.maybe("GRANT", "WAIT", "grant")
            return self.maybe(
                (self.maybe(f"x{self.key(0, 60)}"), "KEY", None, "X", status)
            )

        request = self.counters(
            "cpu_time", "total_elapsed_time", "wait_time", "blocking_session_id"
        )
        return {
            "session_id": number,
            "is_observer": self.random() < 0.1,
            "is_user_process": self.random() < 0.8,
            **{
                name: self.maybe("a", "A")
                for name in ("database_name", "login_name", "host_name")
            },
            "status": self.maybe("idle", "Idle", "active", "idle in transaction"),
            **self.counters("cpu_time", "memory_usage"),
            "open_transaction_count": self.maybe(0, 2),
            "last_request_start_time": self.maybe(*TIMESTAMPS),
            "wait_event_type": self.maybe("Lock", "lock", "IO"),
            "query_text": self.maybe("", LONG_TEXT),
            "request": self.maybe(request, request, {}),
            "waiting_tasks": self.entries(3, make_waiting_task),
            "lock_requests": self.entries(3, make_lock_request),
        }

    def server(self) -> dict:
        def make_perf_counter(_: int) -> tuple | None:
            object_name = self.maybe(
                "SQL:Buffer Manager  ", "sql:buffer manager", "SQL:Buffer Node"
            )
            names = (
                object_name,
                self.maybe(*COUNTER_NAMES),
                self.maybe("", "_total ", "_Total", "B"),
            )
            return self.maybe(
                (*names, self.maybe(65792, 1), self.maybe(*COUNTER_VALUES))
            )

        def make_wait_stat(i: int) -> dict:
            wait_type = WAIT_TYPES[i] if i < len(WAIT_TYPES) else f"W{i}"
            return {"wait_type": wait_type} | self.counters(
                "wait_time_ms", "waiting_tasks_count"
            )

        def make_cached_plan(i: int) -> dict:
            return {
                "plan_handle": f"p{i}",
                **self.counters("usecounts", "size_in_bytes"),
                "query_plan": self.maybe(
                    "<a>\n<TABLESCAN/>", "<IndexScan/>", "<Index Scan/>"
                ),
                "query_text": self.maybe(LONG_TEXT),
            }

        return {
            "database_names": self.entries(4, lambda i: (i, self.maybe("one", "two"))),
            "wait_stats": self.entries(45, make_wait_stat),
            "perf_counters": self.entries(40, make_perf_counter),
            "buffer_pages": self.entries(
                40, lambda _: self.maybe((self.maybe(0, 1, 8, 9), 1))
            ),
            "cached_plans": self.entries(20, make_cached_plan),
        }

    def table(self, number: int, _: int) -> dict:
        def make_index(i: int) -> dict:
            return {
                "index_id": i,
                "name": self.maybe("t_pkey", "T_PKEY", "ix"),
                "type_desc": self.maybe("HEAP", "Heap", "CLUSTERED", "NONCLUSTERED"),
                "avg_fragmentation_in_percent": self.maybe(10.0, 10.01, 55.5, NAN),
                **self.counters("idx_scan", "index_bytes", "page_count"),
            }

        def make_index_usage(i: int) -> tuple:
            return (i * 2, *(self.maybe(0, 0, 0, 4) for _ in range(4)))

        def make_missing_index(i: int) -> dict:
            column_list_fields = (
                "equality_columns",
                "inequality_columns",
                "included_columns",
            )
            return {
                "index_handle": i,
                **{
                    name: self.maybe("[a], [b]", "[a,b],  [c]", "")
                    for name in column_list_fields
                },
                **self.counters("user_seeks", "user_scans"),
                "avg_total_user_cost": self.maybe(0.1, 3.3),
                "avg_user_impact": self.maybe(0.0, 0.5, 99.9, 99.1, -1.0),
            }

        return {
            "object_id": number // 2,
            "database_id": number % 2,
            "schema_name": self.maybe("dbo"),
            "table_name": self.maybe("loans", "a]b"),
            "is_user_table": self.maybe(True, True, False),
            **self.counters("seq_scan", "seq_tup_read", "n_live_tup", "n_dead_tup"),
            **self.counters(
                "heap_blks_read", "heap_blks_hit", "table_bytes", "total_bytes"
            ),
            "last_vacuum": self.maybe(*TIMESTAMPS),
            "index_list": self.entries(5, make_index),
            "index_usage": self.entries(3, make_index_usage),
            "missing_indexes": self.entries(3, make_missing_index),
        }

    def events(self) -> dict:
        trace_sizes = [700] + [self.randint(1, 12) for _ in range(20)]
        spans = [
            self.span(trace_id, n)
            for trace_id, size in enumerate(trace_sizes, 1)
            for n in range(size)
        ]
        return {
            "query_samples": self.with_copies(
                [self.execution(number) for number in range(900)]
            ),
            "trace_spans": self.with_copies(spans),
            "metric_samples": self.with_copies(
                [self.metric_sample() for _ in range(4000)]
            ),
        }

    def execution(self, number: int) -> dict:
        comment = self.choice(SQL_COMMENTS).format(
            trace=self.key(1, 22), span=self.key(0, 9)
        )
        metric_cols = ("duration_ms", "wait_ms", "rows_examined", "rows_returned")
        return {
            "sample_id": number,
            "instance": self.choice("aab"),
            "ts": self.choice(TIMESTAMPS[-4:]),
            "sql_text": self.maybe(comment + self.choice(STATEMENTS)),
            "wait_type": self.maybe(*WAIT_TYPES),
            **{
                name: self.maybe(0, 99, 100, 200, -1, self.randint(0, 10**6))
                for name in metric_cols
            },
            "cpu_ms": number % 7 or None,
            "logical_reads": number,
        }

    def span(self, trace_id: int, number: int) -> dict:
        parent_id = self.choice([number - 1] * 8 + [0, number, number + 2, -5])
        return {
            "trace_id": str(trace_id),
            "span_id": str(number),
            "parent_span_id": self.maybe(str(parent_id)),
            "service": self.choice(("api", "db", "api>db", "")),
            "resource": self.maybe("GET /"),
            "start_ts": self.choice(TIMESTAMPS),
            "duration_ms": self.maybe(1, 40, None),
        }

    def metric_sample(self) -> dict:
        seconds = self.choice((0, 3600, 3900, 60)) + self.choice(
            (-10, 0, 0, 10, 20, 30, 60, 240)
        )
        return {
            "instance": self.choice("aaabé"),
            "metric": self.choice(METRICS),
            "labels": self.choice(LABEL_SETS),
            "ts": ago(seconds=seconds, microseconds=self.choice((0, 0, 0, 1, -1))),
            "value": self.maybe(
                NAN, 0.0, 0.1, 1.0, 5.0, 90.0, 100.0, 300.0, 600.0, 2e6, -2.0
            ),
        }
