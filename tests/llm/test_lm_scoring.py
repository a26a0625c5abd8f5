import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyglass.llm import jobs
from tallyglass.llm.context_tree import compute_code_lengths
from tallyglass.llm.documents import SCHEMA
from tallyglass.llm.lm_scoring import score_documents
from tests.building import make_arrow_table, write_exports, make_df, values
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    split_words,
)


class ReferenceContextTree:
    """Reference implementation of context-tree weighting (CTW) that processes one bit at a time."""

    def __init__(self, depth: int):
        self.depth = depth
        self.counts, self.own, self.children, self.weighted = (
            defaultdict(float) for _ in range(4)
        )

    def log10_probability(self, text: str | None, *, learn: bool) -> float:
        stream = b"\xfe" * self.depth + lower_ascii(text).encode() + b"\xff"
        total = 0.0
        for pos in range(self.depth, len(stream)):
            bits = f"{stream[pos]:08b}"
            for bit_index in range(8):
                path = [
                    (stream[pos - n : pos], bits[:bit_index])
                    for n in range(self.depth + 1)
                ]
                total += self.step(path, bits[bit_index], learn)
        return total / math.log(10)

    def step(self, path: list, bit: str, learn: bool) -> float:
        log_prob = None
        for node in reversed(path):
            node_count = self.counts[node, "0"] + self.counts[node, "1"]
            kt_estimate = self.own[node] + math.log(
                (self.counts[node, bit] + 0.5) / (node_count + 1)
            )
            children = self.children[node] + (log_prob or 0)
            weighted = (
                kt_estimate
                if log_prob is None
                else np.logaddexp(kt_estimate, children) - math.log(2)
            )
            log_prob = weighted - self.weighted[node]
            if learn:
                self.counts[node, bit] += 1
                self.own[node], self.children[node], self.weighted[node] = (
                    kt_estimate,
                    children,
                    weighted,
                )
        return log_prob


@pytest.mark.parametrize(("depth", "block_bytes"), [(0, 10**6), (3, 300)])
def test_scores_match_reference_context_tree(spark, depth, block_bytes):
    rows = [
        (seed, generate_text(seed, 15, "ol")) for seed in range(40)
    ] + make_edge_case_rows(50)
    tree = ReferenceContextTree(depth)
    for doc_id, text, *_ in rows:
        if doc_id is not None and doc_id > 9:
            tree.log10_probability(text, learn=True)

    docs = make_documents_df(spark, rows)
    scored_df = score_documents(
        docs, train=col("doc_id") > 9, depth=depth, block_bytes=block_bytes
    )
    expected = sort_rows(
        (doc_id, len((text or "").encode()), tree.log10_probability(text, learn=False))
        for doc_id, text, *_ in rows
    )
    assert sort_rows(
        values(scored_df, "doc_id", "n_bytes", "score", "bits_per_byte")
    ) == [
        (
            doc_id,
            size,
            pytest.approx(score),
            pytest.approx(-score * math.log2(10) / (size + 1)),
        )
        for doc_id, size, score in expected
    ]


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark):
    counts = {(b"ab", 99): 10**12, (b"ab", 0): 3, (b"cb", 100): 5}
    ngrams = [
        (int.from_bytes(context + bytes([byte])), counts.get((context, byte), 0))
        for context in (b"ab", b"cb", b"zb", b"zz")
        for byte in range(256)
    ]
    probability_by_context = Counter()
    for ngram, bits in values(
        compute_code_lengths(make_df(spark, "gram bigint, count bigint", ngrams), 2)
    ):
        probability_by_context[ngram >> 8] += 2**-bits
    assert list(probability_by_context.values()) == pytest.approx([1] * 4)


def test_unigram_baseline_matches_brute_force_and_held_out_text_compresses_better_than_noise(
    spark, tmp_path
):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2

    in_domain_id, out_of_domain_id, large_doc_id, *_ = filter(
        is_held_out, range(100, 900)
    )
    rows = [
        (seed, generate_text(seed, 50)) for seed in range(100)
    ] + make_edge_case_rows(1000)
    rows += [
        (in_domain_id, generate_text(-1, 80)),
        (out_of_domain_id, generate_text(-1, 80, "qw")),
    ]
    rows += [(large_doc_id, (generate_text(-1, 80) + " ") * 7000)]
    counts = Counter(
        token
        for doc_id, text, *_ in rows
        if not is_held_out(doc_id)
        for token in [
            *split_words(lower_ascii(text)),
            None,
        ]
    )

    def compute_baseline_row(doc_id: int | None, text: str | None, *_) -> tuple:
        token_counts = [
            counts[token] for token in [*split_words(lower_ascii(text)), None]
        ]
        smoothed_total = counts.total() + len(counts) + 1
        score = pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            score,
        )

    source = write_exports(tmp_path, documents=make_arrow_table(SCHEMA, rows))
    actual = values(jobs.language_model_scores(spark, source))
    assert sort_rows(row[:6] for row in actual) == sort_rows(
        compute_baseline_row(*row) for row in rows
    )
    bits_per_byte = {row[0]: row[-1] for row in actual}
    assert bits_per_byte[in_domain_id] < 2.2 and bits_per_byte[out_of_domain_id] > 6
    assert bits_per_byte[large_doc_id] == pytest.approx(
        bits_per_byte[in_domain_id], rel=0.02
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scored_df = score_documents(
        make_documents_df(spark, [(1, "ab c")]), train=lit(False), depth=1
    )
    assert values(
        scored_df, "bits_per_byte", "n_known", "train_tokens", "base_score"
    ) == [(8, 0, 0, 0)]
    assert score_documents(make_documents_df(spark, []), depth=1).isEmpty()
