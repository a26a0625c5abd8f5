from collections import Counter

import corpus_pipeline
from tallyglass.llm.documents import SCHEMA
from tallyglass.scratch import materialize
from tests.building import make_arrow_table, write_exports, values
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (n, generate_text(n, 150, lang), lang, "ab"[n % 5 == 0])
        for n, lang in enumerate(["ka", "ol"] * 40)
    ]
    long_text = generate_text(-1, 20_000)
    dirty_rows = [
        (100, generate_text(0, 150, "qw"), None, "a"),
        (101, clean_rows[0][1].upper(), "ka", "a"),
        (102, long_text, None, "a"),
        (103, long_text + " kaki", "ka", "a"),
    ]
    docs = input_df = make_documents_df(
        spark, clean_rows + dirty_rows + make_edge_case_rows(5000)
    )
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, "unused"))
        per_document_df = (
            docs.filter("piece = 0") if "sequence_id" in docs.columns else docs
        )
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in values(per_document_df, "doc_id"))
        )

    language_filtered, exact_deduped, near_deduped, resampled, packed = (
        id_counts_by_stage
    )
    assert language_filtered == Counter(
        [*range(80), 101, 102, 103, None, 903, 903, 903, 906]
    )
    assert exact_deduped == language_filtered - Counter([0, 903])
    assert near_deduped == exact_deduped - Counter([103])
    assert resampled.keys() < near_deduped.keys() and max(resampled.values()) > 2
    assert packed == resampled


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_exports(tmp_path, documents=make_arrow_table(SCHEMA, []))
    ).isEmpty()
