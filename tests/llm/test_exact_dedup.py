import re
from hashlib import md5

import duckdb
import pyarrow.parquet as pq

from tallyglass.llm import duckdb_sql, jobs
from tallyglass.llm.documents import SCHEMA
from tallyglass.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tests.building import make_arrow_table, collect_by_key, write_exports, values
from tests.comparison import assert_table_equal
from tests.llm.corpus import make_documents_df, make_edge_case_rows, sort_rows

# A published pair of different texts with the same MD5 digest.
MD5_COLLISION_PAIR = (
    "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
    "TEXTCOLLBYfGiJUETHQ4hEcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
)


def test_duplicate_groups_match_reference_sql(spark, data_dir, tmp_path):
    case_variants = [(1, "Éa B"), (2, "ÉA b"), (3, "éa b"), (4, "Éa  b")]
    hot_key_rows = [(doc_id, "the same") for doc_id in range(10, 400)]
    edge_case_source = write_exports(
        tmp_path,
        documents=make_arrow_table(
            SCHEMA, make_edge_case_rows() + case_variants + hot_key_rows
        ),
    )
    for source in (edge_case_source, str(data_dir / "sf0.001")):
        with duckdb.connect() as conn:
            conn.register("documents", pq.read_table(f"{source}/documents.parquet"))
            expected = conn.sql(duckdb_sql.EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()
        assert_table_equal(jobs.exact_copy_groups(spark, source).toArrow(), expected)


def test_md5_collision_does_not_merge_groups(spark, written_plans):
    text_a, text_b = MD5_COLLISION_PAIR
    assert md5(text_a.encode()).digest() == md5(text_b.encode()).digest()
    groups = find_exact_duplicate_groups(
        make_documents_df(
            spark, list(enumerate([text_a, text_b, text_a, "x", "x", "y"]))
        )
    )
    assert collect_by_key(groups, "doc_id", "keep_id", "group_size", "kept") == {
        0: (0, 2, True),
        1: (1, 1, True),
        2: (0, 2, False),
        3: (3, 2, True),
        4: (3, 2, False),
        5: (5, 1, True),
    }
    assert not re.search("Python|InArrow|Pandas|NestedLoop", written_plans(groups))


def test_keeps_one_complete_row_per_group(spark):
    rows = make_edge_case_rows(100)
    docs = make_documents_df(spark, rows)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = set(rows) - {(None, None, None, None, None), (901, "", None, "b", 0)}
    assert sort_rows(values(deduplicated, *docs.columns[:5])) == sort_rows(expected)


def test_empty_input_returns_empty_result(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
