from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyglass.llm import jobs, tokens
from tallyglass.llm.packing import assemble_sequences, pack_pieces
from tallyglass.llm.packing_plan import (
    best_fit_decreasing,
    apply_linear_grouping,
    plan_bins,
)
from tallyglass.llm.tokens import (
    CachingEncoder,
    default_tokenizer_path,
    tokenize_into_pieces,
)
from tests.building import make_df, values
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)

TEXT_FRAGMENTS = [
    *"ab1!'sé🙂\x00\x1c",
    *" " * 4,
    *"\n\t\r\x85\xa0",
    "'ll",
    "<|endoftext|>",
    "word",
]
TEXT_FRAGMENTS += map(chr, (0x1680, 0x180E, 0x2003, 0x200B, 0x2028, 0x3000))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (
        Path(default_tokenizer_path()).with_name(request.param).read_text("utf-8")
    )
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def count_bins(plan) -> int:
    return sum(bins.count for bins in plan)


@settings(max_examples=1000, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_caching_encoder_matches_tokenizer(encoders, texts):
    caching_encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in caching_encoder.encode(pa.array(texts))] == expected


def test_cache_eviction_does_not_change_token_ids(monkeypatch, tokenizer):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    encoder = CachingEncoder(Path(default_tokenizer_path()).read_text("utf-8"))
    for text in (generate_text(seed % 3, 100) for seed in range(9)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 5) | st.integers(1, 10**11)),
    st.integers(1, 30),
)
def test_plan_packs_every_item_once_within_bin_capacity(histogram, groups):
    packed_counts = Counter()
    for bins in plan_bins(histogram, 64, groups=groups):
        used = sum(length * per_bin for length, per_bin in bins.contents)
        assert bins.count > 0 and 0 < used == 64 - bins.free <= 64
        for length, per_bin in bins.contents:
            packed_counts[length] += per_bin * bins.count
    assert packed_counts == Counter(histogram)


def test_linear_grouping_makes_equal_sized_groups_and_rounds_lengths_up():
    assert apply_linear_grouping({9: 1, 8: 3, 5: 1, 4: 4}, 3) == {9: 3, 8: 3, 4: 3}


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert count_bins(best_fit_decreasing([], histogram, 1000)) == 1100
    assert count_bins(plan_bins(histogram, 1000, groups=10)) == 900


def test_plan_for_billions_of_pieces_is_compact_with_little_padding():
    lengths = np.random.default_rng(0).lognormal(6.4, 0.9, 10**6).astype(int) % 2048 + 1
    histogram = {
        length: count * 10**4 for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_bins(histogram, 2048)
    assert len(plan) < 10_000
    assert count_bins(plan) * 2048 < 1.005 * sum(
        length * count for length, count in histogram.items()
    )


def test_layout_includes_every_piece_with_contiguous_offsets(spark, tokenizer):
    rng = Random(0)
    rows = [
        (seed, generate_text(seed, rng.randint(1, 600))) for seed in range(200)
    ] + make_edge_case_rows(40_000)
    rows += [(300 + n, " a" * n) for n in (2047, 2048, 4095)] + [
        (n, "copy") for n in range(400, 700)
    ]
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append((doc_id, piece, start, end - start, crc32(ids[start:end])))

    layout = values(jobs.build_sequence_layout(make_documents_df(spark, rows)))
    assert sort_rows(row[:5] for row in layout) == sort_rows(expected)
    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(layout, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048 and sorted(sequence_lengths) == list(
        range(len(sequence_lengths))
    )
    assert len(sequence_lengths) * 2048 < 1.05 * sum(sequence_lengths.values())


def test_assembled_sequences_decode_to_original_texts(spark, tokenizer):
    texts = {seed: generate_text(seed, seed, "ви") for seed in range(12)}
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, list(texts.items())),
        default_tokenizer_path(),
        capacity=200,
    )
    pieces_df = pieces_df.withColumns(
        dict.fromkeys(("offset", "turn", "seat", "row"), lit("other"))
    )
    decoded = {}
    for _, ids, doc_ids, lengths in values(
        assemble_sequences(pack_pieces(pieces_df, capacity=200))
    ):
        parts = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        decoded |= {
            doc_id: tokenizer.decode(part[:-1].tolist())
            for doc_id, part in zip(doc_ids, parts)
        }
    assert decoded == texts


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert jobs.build_sequence_layout(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            make_df(spark, "doc_id int, piece int, length int", [(1, 0, 9)]), capacity=8
        )
