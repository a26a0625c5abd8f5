from statistics import mean
from zlib import crc32

import pytest

from tallyglass.llm import jobs
from tallyglass.llm.documents import read_documents
from tallyglass.llm.language import (
    drop_unidentified_languages,
    fit_language_model,
    identify_languages,
    ngram_counts,
)
from tests.building import collect_by_key, values
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)

# The "ol" language is written in two scripts, Latin and Cyrillic.
LABELS = {"ka": "ka", "ol": "ol", "ви": "ol"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, script), label)
        for script, label in LABELS.items()
        for n in range(150)
    ]
    return fit_language_model(
        make_documents_df(spark, rows + make_edge_case_rows(100)), sample_size=60
    )


def test_identifies_held_out_documents_and_rarely_rejects_prose(spark, data_dir):
    source = str(data_dir / "sf0.01")
    ground_truth = collect_by_key(
        read_documents(spark, source), "doc_id", "lang", "text"
    )
    predictions = values(jobs.language_predictions(spark, source))
    assert {row[:2] for row in predictions} == {
        (n, crc32(str(n).encode()) % 4 == 2) for n in ground_truth
    }
    assert (
        mean(
            lang == ground_truth[n][0]
            for n, held_out, lang, *_ in predictions
            if held_out
        )
        > 0.97
    )
    assert all(0 <= score <= 1 for *_, score, _ in predictions)
    assert (
        mean(
            rejected
            for n, *_, rejected in predictions
            if len(set(ground_truth[n][1].split())) > 60
        )
        < 0.01
    )


def test_fits_centroid_per_script_and_rejects_unknown_languages(spark, model):
    texts = [generate_text(-1, 300, script) for script in (*LABELS, "qw")] + [
        generate_text(-1, 3),
        "kaki " * 2000,
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, list(enumerate(texts))), model
    )
    predictions = collect_by_key(
        predictions_df, "doc_id", "lang_pred", "score", "rejected"
    )
    assert [predictions[n][0] for n in (0, 1, 2, 4)] == ["ka", "ol", "ol", "ka"]
    assert min(predictions[n][1] for n in (0, 1, 2)) > 0.9
    assert [predictions[n][2] for n in range(6)] == [
        False,
        False,
        False,
        True,
        False,
        True,
    ]


def test_handles_edge_case_rows(spark, model):
    docs = make_documents_df(spark, make_edge_case_rows())
    predictions = values(identify_languages(docs, model))
    assert len(predictions) == len(make_edge_case_rows())
    assert {row for row in predictions if row[1] == "und"} == {
        (doc_id, "und", 0, True) for doc_id in (None, 900, 901, 902, 905)
    }
    filtered = drop_unidentified_languages(docs, model)
    assert filtered.columns == docs.columns
    assert sort_rows(values(filtered, "doc_id")) == sort_rows(
        zip((None, 903, 903, 903, 906))
    )


def test_ngram_counts_use_only_letters_and_word_boundaries():
    clean_counts = ngram_counts("ab é")
    noisy_counts = ngram_counts("...AB, 12\nÉ!")
    assert [array.tolist() for array in clean_counts] == [
        array.tolist() for array in noisy_counts
    ]
    assert clean_counts[1].sum() == 5 + 4 + 3


def test_model_fit_without_labels_predicts_undetermined(spark):
    docs = make_documents_df(spark, [(1, "some text")])
    model = fit_language_model(docs)
    assert values(identify_languages(docs, model)) == [(1, "und", 0, True)]
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
