"""Tests for PII detection. All names, numbers, addresses and credentials are synthetic."""

import re
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyglass.llm import jobs, pii, pii_features
from tallyglass.llm.documents import SCHEMA
from tallyglass.llm.pii_examples import generate_synthetic_examples
from tallyglass.llm.pii_features import Tokens, compute_inner_score_bounds
from tallyglass.llm.pii_patterns import find_pattern_spans
from tallyglass.llm.semi_crf import Segment, SemiCrf, compute_gradient
from tests.building import make_arrow_table, write_exports, values
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)

CARD_NUMBER = "4111111111111111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_matches(text: str) -> list[tuple]:
    def is_valid(kind: str, matched_text: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
        luhn_sum = sum(
            sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in matched_text.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def enumerate_segmentations(start: int, num_tokens: int):
    """Yield every segmentation with two entity types and entities of up to three tokens."""
    if start == num_tokens:
        yield []
        return
    yield from enumerate_segmentations(start + 1, num_tokens)
    for end in range(start + 1, min(start + 3, num_tokens) + 1):
        for rest in enumerate_segmentations(end, num_tokens):
            yield from ([Segment(start, end, kind), *rest] for kind in (0, 1))


def score_paths(model: SemiCrf, features: np.ndarray, paths: list) -> np.ndarray:
    scores = model.scores(features, len(features) - np.arange(len(features)))
    return np.array(
        [
            sum(scores[start, end - start - 1, kind] for start, end, kind in path)
            + sum(
                model.transitions[a.kind, b.kind]
                for a, b in zip(path, path[1:])
                if a.end == b.start
            )
            for path in paths
        ]
    )


def make_random_crf_inputs(seed: int) -> tuple[SemiCrf, np.ndarray]:
    rng = np.random.default_rng(seed)
    model = SemiCrf(rng.normal(3.5, 1, (9, 2)), rng.normal(0, 2, (2, 2)))
    return model, rng.integers(9, size=(5, 3, 2))


@pytest.fixture(scope="module")
def background(spark):
    return make_documents_df(
        spark, [(seed, generate_text(seed, 100)) for seed in range(50)]
    )


@pytest.fixture(scope="module")
def tagger(background):
    return pii.fit_tagger(generate_synthetic_examples(background))


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (0é٣", "a@b.c", "1.2", "255.", "256", "00", "1234", CARD_NUMBER]
        )
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == find_reference_matches("".join(parts))


def test_pattern_matching_takes_linear_time_on_long_runs():
    assert (
        find_pattern_spans(f"{'a' * 10**6} @ {'1' * 10**6} {'0' * 9000}1.2.3.4")[0].kind
        == "ip"
    )


@pytest.mark.parametrize("seed", range(20))
def test_decode_returns_highest_scoring_segmentation(seed):
    model, features = make_random_crf_inputs(seed)
    decoded = model.decode([features[:2], features[2:]], 5)
    best_score = score_paths(model, features, list(enumerate_segmentations(0, 5))).max()
    assert score_paths(model, features, [decoded])[0] == pytest.approx(best_score)


def test_gradient_matches_finite_differences_of_log_likelihood():
    model, features = make_random_crf_inputs(0)
    examples = [(features, [Segment(0, 2, 1), Segment(2, 3, 0)]), (features[:3], [])]

    def log_likelihood() -> float:
        return sum(
            score_paths(model, example_features, [gold_path])[0]
            - np.logaddexp.reduce(
                score_paths(
                    model,
                    example_features,
                    list(enumerate_segmentations(0, len(example_features))),
                )
            )
            for example_features, gold_path in examples
        )

    active_features, *gradients = compute_gradient(model, examples)
    assert active_features.tolist() == list(range(9))
    for params, gradient in zip(model, gradients):
        for index in np.ndindex(params.shape):
            before = log_likelihood()
            params[index] += 1e-6
            assert (log_likelihood() - before) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_exact_match_precision_and_recall_on_held_out_examples(background, tagger):
    expected, predicted = set(), set()
    for example_id, (text, spans) in enumerate(
        values(generate_synthetic_examples(background, count=5000))[4000:]
    ):
        expected |= {(example_id, *span.values()) for span in spans}
        predicted |= {
            (example_id, *finding[:3]) for finding in pii.find_pii_spans(text, tagger)
        }
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_tagger_detects_pii_missed_by_patterns_without_false_positives(spark, tagger):
    expected_masked = {
        "call (415) 555-0134 today": "call [PHONE] today",
        f"use +1 (415) 555-0134 {CARD_NUMBER} now": "use [PHONE] [CARD] now",
        "🙂 write to ana [at] example [dot] org soon": "🙂 write to [EMAIL] soon",
        "ask Dr. Ana Exemplo at 12 Sample Street now": "ask Dr. [NAME] at [ADDRESS] now",
        'set token = "0123456789abcdef0123456789abcdef" here': 'set token = "[SECRET]" here',
        "filed as 000-12-3456 there": "filed as [ID] there",
        "from a@10.0.0.1 only": "from [EMAIL] only",
    }
    non_pii_texts = [
        "order 4111111111111112 left on 2024-01-15",
        "Apache License, Version 2.0.",
        "v1.12.3",
    ]
    texts = [
        *expected_masked,
        *non_pii_texts,
        generate_text(-1, 300) + " 42 " + generate_text(-2, 300),
    ]
    detected_df = pii.detect_pii(
        make_documents_df(spark, list(enumerate(texts))), tagger
    )
    masked_df = detected_df.select(
        "text", pii.mask_pii(col("text"), col("spans")).alias("masked")
    )
    assert dict(values(masked_df)) == dict(zip(texts, texts)) | expected_masked


@pytest.mark.parametrize(
    "lead, kind, entity",
    [
        ("Name:", "name", "John Smith"),
        ("password:", "secret", "correcthorsebatterystaple"),
        ("Bearer", "secret", "madeUpKeyWithLettersOnlyXyz"),
    ],
)
def test_detects_entity_without_nearby_digits(tagger, lead, kind, entity):
    # The name and credentials are synthetic test data.
    text = f"{generate_text(-3, 2500)} {lead} {entity} and {generate_text(-4, 100)}"
    start = text.index(entity)
    assert pii.find_pii_spans(text, tagger) == [
        (kind, start, start + len(entity), False)
    ]


def test_score_bounds_prune_candidates_without_changing_results(background, tagger):
    score_bounds = compute_inner_score_bounds(tagger)
    texts = [
        text
        for text, _ in values(generate_synthetic_examples(background, count=4500))[
            4000:
        ]
    ]
    for text in [*texts, " ".join(texts), "", " \n"]:
        assert pii.find_pii_spans(text, tagger, score_bounds) == pii.find_pii_spans(
            text, tagger
        )
    non_pii_tokens = Tokens(generate_text(-5, 3000))
    assert (
        len(non_pii_tokens.viable_firsts(tagger, score_bounds))
        < len(non_pii_tokens) / 2
    )


def test_batch_tagging_matches_per_text_tagging(background, tagger):
    texts = [
        text
        for text, _ in values(generate_synthetic_examples(background, count=4300))[
            4000:
        ]
    ]
    texts += [
        "",
        "ask Dr.",
        "Ana Exemplo",
        " \n",
        "call (415)",
        "555-0134",
        "\0",
        "",
        "🙂",
        CARD_NUMBER,
    ]
    batch_spans = pii.find_pii_spans_batch(
        texts, tagger, compute_inner_score_bounds(tagger)
    )
    assert batch_spans == [pii.find_pii_spans(text, tagger) for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"aZ_@. \n\t\0\x1c\xa00é٣ǅΣİ²ⓐ中🙂", "Mr", "mr", "256", "a" * 8]
        )
    )
)
def test_tokens_and_features_match_reference_implementation(parts):
    text = "".join(parts)
    tokens = Tokens(text)
    reference_matches = list(re.finditer(r"[^\W_]+|\S", text))
    assert list(zip(tokens.starts, tokens.ends)) == [
        match.span() for match in reference_matches
    ]
    for match, (word, shape, short_shape, separator, *counts) in zip(
        reference_matches, tokens._traits.T.tolist()
    ):
        prev_char = f"\n{text}"[match.start()]
        assert separator == crc32(
            b"\n" if prev_char == "\n" else b" " * prev_char.isspace()
        )
        assert word == crc32(match[0].lower().encode())
        assert (shape, short_shape, *counts) == pii_features._traits(match[0])


def test_word_shape_is_computed_once_for_words_with_same_shape(monkeypatch):
    shape_calls = []
    monkeypatch.setattr(
        pii_features, "_shape", lambda token: shape_calls.append(token) or "a"
    )
    assert len(Tokens(" ".join(map("".join, permutations("qwxyz"))))) == 120
    assert len(shape_calls) == 1


def test_tags_every_entity_in_long_text(tagger):
    spans = pii.find_pii_spans("call (415) 555-0134, " * 1500, tagger)
    assert spans == [("phone", 21 * n + 5, 21 * n + 19, False) for n in range(1500)]


def test_audit_reports_pii_and_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (1, f"é {CARD_NUMBER} or 1.2.3.4, a@b.co or (415) 555-0134 or c@d.co"),
        *make_edge_case_rows(),
    ]
    audit_df = jobs.personal_data_audit(
        spark, write_exports(tmp_path, documents=make_arrow_table(SCHEMA, rows))
    )
    pattern_spans = "email:31:37,email:59:65,ip:22:29,card:2:18"
    expected = [
        (
            1,
            2,
            1,
            1,
            0,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},phone:41:55",
        )
    ]
    expected += [(row[0], 0, 0, 0, 0, sha256().hexdigest(), "") for row in rows[1:]]
    assert sort_rows(values(audit_df)) == sort_rows(expected)


def test_training_and_tagging_handle_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    untrained_tagger = pii.fit_tagger(generate_synthetic_examples(empty_df, count=0))
    assert pii.find_pii_spans("a@b.co 12", untrained_tagger) == [("email", 0, 6, True)]
    assert pii.detect_pii(
        empty_df, pii.fit_tagger(generate_synthetic_examples(empty_df, count=9))
    ).isEmpty()
