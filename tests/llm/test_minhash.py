from statistics import mean

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from tallyglass.llm.minhash import MinHash, fingerprint_to_hex
from tests.building import make_df, values
from tests.llm.corpus import make_edge_case_rows, generate_text, make_shingles


def estimate_similarities(spark, minhash: MinHash, pairs: list[tuple]) -> list[float]:
    fingerprints = (minhash.fingerprint(col(name)) for name in ("one", "other"))
    similarity_df = make_df(spark, "one string, other string", pairs).select(
        minhash.likeness(*fingerprints).alias("x")
    )
    return [similarity for (similarity,) in values(similarity_df)]


def jaccard(left_text: str, right_text: str) -> float:
    left, right = (set(make_shingles(text, 5)) for text in (left_text, right_text))
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("words", [8, 100, 1500])
def test_estimates_are_unbiased_regardless_of_empty_bins(spark, bits, words):
    pairs = [
        tuple(
            f"{generate_text(seed, words)} {generate_text(seed + offset, words // 2, 'ol')}"
            for offset in (0, 1000)
        )
        for seed in range(60)
    ]
    estimates = estimate_similarities(spark, MinHash(bits=bits), pairs)
    errors = [estimate - jaccard(*pair) for estimate, pair in zip(estimates, pairs)]
    assert abs(mean(errors)) < 0.025
    assert max(map(abs, errors)) < {1: 0.22, 4: 0.14}[bits]


def test_distinct_short_texts_have_low_similarity(spark):
    assert (
        max(
            estimate_similarities(
                spark, MinHash(), [(f"a{n}", f"b{n}") for n in range(200)]
            )
        )
        < 0.1
    )


def test_equal_texts_have_similarity_one_and_null_is_treated_as_empty(spark):
    pairs = [(text, text) for _, text, *_ in make_edge_case_rows()] + [
        (None, ""),
        ("", " \n"),
        ("A  b", "a b"),
    ]
    assert estimate_similarities(spark, MinHash(), pairs) == [1.0] * len(pairs)
    assert estimate_similarities(spark, MinHash(), []) == []


def test_bin_stores_low_bits_of_minimum_hash(spark):
    text = generate_text(1, 400)
    hashes = [xxh64_intdigest(shingle, 42) for shingle in make_shingles(text, 5)]
    low_bits = [
        min(h for h in hashes if h >> 60 == bin_index) % 16 for bin_index in range(16)
    ]
    hex_col = fingerprint_to_hex(MinHash(bins=16).fingerprint(lit(text))).alias("x")
    assert values(spark.range(1).select(hex_col)) == [
        ("".join(f"{n:x}" for n in low_bits[::-1]),)
    ]


def test_rejects_bin_count_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        MinHash(bins=10)
