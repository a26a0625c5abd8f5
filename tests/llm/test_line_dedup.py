import re
from fractions import Fraction
from random import Random

import pytest

from tallyglass.llm import line_dedup
from tallyglass.llm.line_dedup import remove_similar_lines
from tests.building import collect_by_key, values
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    split_words,
)


def brute_force_line_dedup(texts: list[str], threshold: Fraction) -> dict[int, tuple]:
    seen_token_sets, expected = [], {}
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            if tokens := set(split_words(line)):
                if any(
                    len(tokens & other) >= threshold * len(tokens | other)
                    for other in seen_token_sets
                ):
                    removed.append(line_no)
                seen_token_sets.append(tokens)
        cleaned_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        expected[doc_id] = (cleaned_text, len(removed), removed)
    return expected


def generate_near_duplicate_lines(rng: Random) -> list[str]:
    """Generate lines from a small vocabulary, with many near-duplicates and one large cluster."""
    vocabulary = [f"w{i}" for i in range(300)]
    lines = [
        rng.sample(vocabulary[: rng.choice((8, 300))], rng.randint(0, 8))
        for _ in range(100)
    ]
    lines += [rng.sample(vocabulary, rng.choice((10, 20, 45, 250))) for _ in range(50)]
    for _ in range(350):
        base_line = rng.choice(lines)
        shared_tokens = rng.sample(
            base_line, len(base_line) - rng.randint(0, len(base_line) // 4)
        )
        lines.append(
            shared_tokens
            + rng.choices(vocabulary, k=rng.randint(0, 1 + len(base_line) // 6))
        )
    lines += [[*"abcdefghijklmnopq", f"v{i % 200}"] for i in range(300)]
    return [rng.choice(" \t").join(line) for line in rng.sample(lines, len(lines))]


@pytest.mark.parametrize(
    ("threshold", "spreading"),
    [("0.8", {}), ("0.5", {"FIRST_PARTNERS": 50, "SCOUTED_SHARE": 1.0})],
)
def test_removed_lines_match_brute_force(
    spark, monkeypatch, written_plans, threshold, spreading
):
    for name, value in spreading.items():
        monkeypatch.setattr(line_dedup, name, value)
    lines = generate_near_duplicate_lines(Random(threshold))
    texts = ["\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)]
    cleaned = remove_similar_lines(
        make_documents_df(spark, list(enumerate(texts))[::-1]), float(threshold)
    )
    assert collect_by_key(cleaned, *cleaned.columns) == brute_force_line_dedup(
        texts, Fraction(threshold)
    )
    assert not re.search(
        "Python|InArrow|Pandas|NestedLoop|Cartesian", written_plans(cleaned)
    )


def test_matches_largest_superset_within_threshold_at_every_length(spark):
    texts = []
    for size in range(1, 140):
        for excess in (0, 1):
            tokens = [f"t{size}-{excess}-{i}" for i in range(size * 5 // 4 + excess)]
            pair = [" ".join(tokens[:size]), " ".join(tokens)]
            texts.append("\n".join(pair if size % 2 else pair[::-1]))
    cleaned = remove_similar_lines(make_documents_df(spark, list(enumerate(texts))))
    expected = [(doc_id, 1 - doc_id % 2) for doc_id in range(len(texts))]
    assert sorted(values(cleaned, "doc_id", "n_removed")) == expected


def test_handles_ties_chained_matches_long_texts_and_edge_cases(spark):
    rows = [
        (1, "a b c d e\n\na b c"),
        (2, "d c b a a\n\nx"),
        (3, "a b c d f"),
        (907, generate_text(906, 30_000) + " longer\nend"),
        (908, "again\n" * 50_000),
    ]
    cleaned = remove_similar_lines(
        make_documents_df(spark, rows + make_edge_case_rows(30_000))
    )
    expected = [
        (1, rows[0][1], 0),
        (2, "\nx", 1),
        (3, "", 1),
        (907, "end", 1),
        (908, "again\n", 49_999),
    ]
    expected += [
        (doc_id, text or "", 0) for doc_id, text, *_ in make_edge_case_rows(30_000)
    ]
    assert sort_rows(values(cleaned, "doc_id", "text", "n_removed")) == sort_rows(
        expected
    )


def test_does_not_materialize_candidate_pairs_for_near_miss_cluster(spark, monkeypatch):
    materialize = line_dedup.materialize
    row_counts = []

    def materialize_spy(df):
        materialized = materialize(df)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    rng = Random(0)
    fixed_tokens, varying_tokens = ([f"{kind}{i}" for i in range(80)] for kind in "fv")
    lines = [
        " ".join(fixed_tokens + rng.sample(varying_tokens, 30)) for _ in range(1500)
    ]
    cleaned = remove_similar_lines(make_documents_df(spark, list(enumerate(lines))))
    assert collect_by_key(cleaned, *cleaned.columns) == brute_force_line_dedup(
        lines, Fraction("0.8")
    )
    prefix_length = 110 // 5 + 1
    assert max(row_counts) <= len(lines) * prefix_length


def test_finds_match_via_hot_token_at_end_of_prefix(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SCOUTED_SHARE", 1.0)
    lines = ["a b c d e f g h"] * 300 + ["a b c d e f g h x y"]
    cleaned = remove_similar_lines(make_documents_df(spark, list(enumerate(lines))))
    assert collect_by_key(cleaned, *cleaned.columns) == brute_force_line_dedup(
        lines, Fraction("0.8")
    )


def test_skips_verification_for_lines_with_only_exact_duplicates(spark, monkeypatch):
    with_earlier_match = line_dedup._with_earlier_match
    verified_counts = []

    def verification_spy(candidates, jaccard):
        verified_counts.append(candidates.count())
        return with_earlier_match(candidates, jaccard)

    monkeypatch.setattr(line_dedup, "_with_earlier_match", verification_spy)
    duplicated_lines = [
        " ".join(f"t{line_no}-{i}" for i in range(30)) for line_no in range(100)
    ]
    lines = duplicated_lines * 2 + ["a b c d e", "a b c d", "a b c d e", "d c b a"]
    cleaned = remove_similar_lines(make_documents_df(spark, list(enumerate(lines))))
    assert collect_by_key(cleaned, *cleaned.columns) == brute_force_line_dedup(
        lines, Fraction("0.8")
    )
    assert verified_counts == [3]


def test_finds_all_matches_when_tokens_exceed_postings_limit(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SEARCHED_POSTINGS", 2)
    monkeypatch.setattr(line_dedup, "SEARCHED_SHARE", 0.0)
    lines = generate_near_duplicate_lines(Random(1))
    lines += lines[::3]
    cleaned = remove_similar_lines(make_documents_df(spark, list(enumerate(lines))))
    assert collect_by_key(cleaned, *cleaned.columns) == brute_force_line_dedup(
        lines, Fraction("0.8")
    )


def test_query_plans_do_not_inline_token_rarity_table(spark, written_plans):
    cleaned = remove_similar_lines(
        make_documents_df(spark, [(1, "a b c d e"), (2, "a b c d")])
    )
    assert collect_by_key(cleaned, "doc_id", "n_removed") == {1: 0, 2: 1}
    assert max(map(len, written_plans(cleaned).split("\n"))) < 2**line_dedup.RARITY_BITS


def test_deduplicates_identical_lines_before_prefix_join(spark, monkeypatch):
    find_candidates = line_dedup._suspected
    input_counts = []

    def find_candidates_spy(lines, *args):
        input_counts.append(lines.count())
        return find_candidates(lines, *args)

    monkeypatch.setattr(line_dedup, "_suspected", find_candidates_spy)
    lines = ["a b c d e", "a b c d", "x y z"] * 5
    cleaned = remove_similar_lines(make_documents_df(spark, list(enumerate(lines)) * 2))
    expected = [(doc_id, int(doc_id not in (0, 2))) for doc_id in range(len(lines))]
    assert sorted(values(cleaned, "doc_id", "n_removed")) == sorted(expected * 2)
    assert input_counts == [3]


def test_empty_input_returns_empty_result(spark):
    assert remove_similar_lines(make_documents_df(spark, [])).isEmpty()
