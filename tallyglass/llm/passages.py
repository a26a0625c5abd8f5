"""Deduplicate passages by hashing lines or paragraphs.

Each unit of text is normalised and hashed, the digests are grouped across the corpus, and all but
the earliest occurrence are removed. The grouping shuffles only digests and offsets, never text.

A passage that was pasted mid-line, edited or rewrapped shares no line with the original, so every
sliding window of `min_words` words (a *run*) is also a unit. To avoid emitting one row per word,
adjacent runs are first compared in *bundles*. A run's *anchor* is its minimizer, the n-gram with
the smallest hash, and a bundle is the consecutive runs that share an anchor. Identical runs have
identical anchors, so runs are compared individually only when bundles have the same anchor but
different words.
"""

import re
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_intdigest

from tallyglass.llm.batches import concat_texts, make_batch_udf
from tallyglass.llm.documents import document_key, sanitized_text
from tallyglass.operators.skew import salted_join
from tallyglass.operators.sorting import asc
from tallyglass.operators.windows import group_min, with_window_measures
from tallyglass.scratch import materialize

_BLOCK_BREAKS = {"line": re.compile(r"\n"), "paragraph": re.compile(r"\n[^\S\n]*\n")}
# Indexed by code point. U+3000 is the last whitespace, so the final entry covers all higher ones.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])
_MIX = 0x9E3779B97F4A7C15
_OTHER_MIX = 0x94D049BB133111EB

# The 96-bit digest is stored as two integers, which shuffle more compactly than a binary column.
_DIGEST = ["high", "low"]
_SPAN = {"start": pa.int32(), "end": pa.int32()}
_UNIT = pa.struct(
    {"high": pa.int64(), "low": pa.int32(), **_SPAN, "is_short": pa.bool_()}
)
_BUNDLE = pa.struct({"anchor": pa.int64(), "words": pa.int64(), **_SPAN})
_HASHED = pa.struct({"blocks": pa.list_(_UNIT), "bundles": pa.list_(_BUNDLE)})
_CUT = pa.struct({**_SPAN, "first_doc_id": pa.int64()})
_CLEANED = pa.struct(
    {"text": pa.string(), "removed_chars": pa.int64(), "removed": pa.list_(_CUT)}
)


class _WordIndex:
    """Word offsets and hashes for a batch of texts concatenated into `text`.

    Word indices span the whole batch. `origins` holds the character offset at which each text
    starts, and `bounds` holds the index of its first word.
    """

    def __init__(self, texts: list[str]):
        self.text, code_points, self.origins = concat_texts(texts)
        is_space = _IS_SPACE.take(code_points, mode="clip")
        self.starts = np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1
        self.ends = np.flatnonzero(~is_space[:-1] & is_space[1:]) + 1
        self.bounds = self.starts.searchsorted(self.origins)
        space_separated = (
            np.where(is_space, ord(" "), code_points).tobytes().decode("utf-32-le")
        )
        self.hashes, is_multiword = _hash_words(space_separated)
        self._fallen_apart_before = np.cumulative_sum(
            is_multiword, include_initial=True
        )

    def normal_hashes(self, first: int, stop: int) -> np.ndarray:
        """Return the word hashes of a range after normalisation, which may split some words."""
        if self._fallen_apart_before[first] == self._fallen_apart_before[stop]:
            return self.hashes[first:stop]
        return _hash_normalized_forms(
            _normalize_words(self.text[self.starts[first] : self.ends[stop - 1]])
        )

    def rolling_hashes(
        self, word_starts: np.ndarray, word_stops: np.ndarray, base: int = _MIX
    ) -> np.ndarray:
        """Return the polynomial hash of each word range: the sum of its nth word hash * base**n.

        Arithmetic is modulo 2**64. Prefix sums make the cost independent of the range length.
        """
        powers, inverse_powers = (
            np.cumulative_prod(np.full_like(self.hashes, factor), include_initial=True)
            for factor in (base, pow(base, -1, 2**64))
        )
        prefix_sums = np.cumulative_sum(self.hashes * powers[1:], include_initial=True)
        return (prefix_sums[word_stops] - prefix_sums[word_starts]) * inverse_powers[
            word_starts
        ]

    def by_text(
        self,
        kind: pa.StructType,
        word_starts: np.ndarray,
        word_stops: np.ndarray,
        **fields: np.ndarray,
    ) -> pa.ListArray:
        """Group sorted word ranges into one list per text, with offsets relative to that text."""
        list_offsets = word_starts.searchsorted(self.bounds)
        text_offsets = self.origins[:-1].repeat(np.diff(list_offsets))
        fields |= {
            "start": self.starts[word_starts] - text_offsets,
            "end": self.ends[word_stops - 1] - text_offsets,
        }
        columns = [pa.array(fields[field.name], field.type) for field in kind]
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(columns, kind.names)
        )


@dataclass(frozen=True)
class DedupUnits:
    """The units to deduplicate: each `block` and, with `sentence_runs`, each `min_words`-word run.

    A run may start and end anywhere in a sentence. A block shorter than `min_words` can recur by
    chance, so outside a duplicate run it is removed only if at least `min_documents` documents
    contain it.

    Units are compared after NFKC normalisation, case folding and collapsing whitespace.
    """

    block: Literal["line", "paragraph"] = "line"
    min_words: int = 30
    sentence_runs: bool = True
    min_documents: int = 20

    def __post_init__(self):
        if self.min_words < 1:
            raise ValueError("min_words must be positive")
        if self.min_documents < 2:
            raise ValueError("min_documents must be at least 2")

    def hashed(self, texts: list[str]) -> pa.StructArray:
        """Return the hashed `blocks` and `bundles` of each text."""
        words = _WordIndex(texts)
        return pa.StructArray.from_arrays(
            [self.blocks(words), self.bundles(words)], _HASHED.names
        )

    def blocks(self, words: _WordIndex) -> pa.ListArray:
        """Return the digest, start, end and `is_short` flag of each block, grouped by text."""
        word_starts, word_stops = _word_ranges_between_breaks(
            _BLOCK_BREAKS[self.block], words
        )
        word_hashes = list(
            map(words.normal_hashes, word_starts.tolist(), word_stops.tolist())
        )
        high, low = (
            np.array(list(map(_compute_digest, word_hashes)), np.int64).reshape(-1, 2).T
        )
        is_short = np.fromiter(map(len, word_hashes), int) < self.min_words
        return words.by_text(
            _UNIT, word_starts, word_stops, high=high, low=low, is_short=is_short
        )

    def bundles(self, words: _WordIndex) -> pa.ListArray:
        """Return the anchor hash, content hash, start and end of each bundle, grouped by text."""
        text_stops = words.bounds[1:].repeat(np.diff(words.bounds))
        run_starts = np.flatnonzero(
            text_stops - np.arange(len(text_stops)) >= self.min_words
        )
        if not self.sentence_runs or not len(run_starts):
            return pa.array([[]] * (len(words.bounds) - 1), pa.list_(_BUNDLE))
        ngram_size = (self.min_words + 2) // 3
        powers = np.cumprod(np.full(ngram_size, _MIX, np.uint64))
        ngram_hashes = sliding_window_view(words.hashes, ngram_size) @ powers
        minimizer_offsets = sliding_window_view(
            ngram_hashes, self.min_words - ngram_size + 1
        ).argmin(axis=1)
        anchor_indices = run_starts + minimizer_offsets[run_starts]
        is_first_run = np.diff(anchor_indices, prepend=-1) != 0
        is_last_run = np.diff(anchor_indices, append=-1) != 0
        word_starts = run_starts[is_first_run]
        word_stops = run_starts[is_last_run] + self.min_words
        anchor_hashes = ngram_hashes[anchor_indices[is_first_run]].view(np.int64)
        content_hashes = words.rolling_hashes(word_starts, word_stops).view(np.int64)
        return words.by_text(
            _BUNDLE, word_starts, word_stops, anchor=anchor_hashes, words=content_hashes
        )

    def runs(self, texts: list[str], bundles: pa.ListArray) -> pa.ListArray:
        """Expand the given bundles of each text into runs, with the same schema as `blocks`."""
        words = _WordIndex(texts)
        starts, ends = map(np.sort, _to_global_offsets(bundles, words.origins))
        bundle_starts = words.starts.searchsorted(starts)
        run_counts = (
            words.starts.searchsorted(ends) - bundle_starts - self.min_words + 1
        )
        word_starts = np.arange(run_counts.sum()) + (
            bundle_starts - (run_counts.cumsum() - run_counts)
        ).repeat(run_counts)
        word_stops = word_starts + self.min_words
        high = words.rolling_hashes(word_starts, word_stops).view(np.int64)
        low = (
            words.rolling_hashes(word_starts, word_stops, _OTHER_MIX).view(np.int64)
            >> 32
        )
        is_short = np.zeros(len(word_starts), bool)
        return words.by_text(
            _UNIT, word_starts, word_stops, high=high, low=low, is_short=is_short
        )


def remove_repeated_passages(
    docs: DataFrame, units: DedupUnits = DedupUnits(), *, rank: Column | None = None
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `removed_chars` and `removed` spans for each row.

    Each span has its `start` and `end` in the original text, and the `first_doc_id` containing the
    earliest occurrence of its first unit. Spans separated only by whitespace are merged.

    The earliest occurrence is chosen by lowest numeric `rank` (nulls last), then lowest id (nulls
    first), then lowest offset, so duplicates within a document are also removed. Rows with the same
    id and text count as one document and are not deduplicated against each other.
    """
    rank = (
        lit(0.0) if rank is None else coalesce(rank.cast("double"), lit(float("inf")))
    )
    digests = make_batch_udf(units.hashed, _HASHED)(sanitized_text())
    hashed = docs.select(rank.alias("rank"), document_key(), digests.alias("units"))
    hashed = materialize(hashed.select("rank", "doc.*", "units.*"))
    blocks, bundles = (
        hashed.select("rank", "doc_id", "text_hash", inline(name))
        for name in _HASHED.names
    )
    texts = docs.select(document_key(), sanitized_text())

    anchor_matches = _find_repeat_occurrences(bundles, ["anchor"], "words")
    is_exact_duplicate = (col("words") == col("first.words")) & (
        col("cut_from") == col("start")
    )
    runs = _expand_bundles_to_runs(
        anchor_matches.filter(~is_exact_duplicate), texts, units
    )
    duplicates = _find_repeat_occurrences(blocks.unionByName(runs), _DIGEST)

    cut_cols = [
        _doc_key_struct(),
        struct(col("cut_from").alias("start"), "end", "first.doc_id").alias("cut"),
    ]
    cuts = materialize(
        anchor_matches.filter(is_exact_duplicate)
        .select(*cut_cols)
        .union(duplicates.filter(~col("is_short")).select(*cut_cols))
        .union(
            _filter_by_document_frequency(
                duplicates.filter("is_short"), units.min_documents
            ).select(*cut_cols)
        )
        .groupBy("doc")
        .agg(sort_array(collect_set("cut")).alias("cuts"))
    )
    return (
        texts.join(cuts, "doc", "left")
        .select(
            "doc.doc_id",
            make_batch_udf(_remove_spans_batch, _CLEANED)("text", "cuts").alias(
                "cleaned"
            ),
        )
        .select("doc_id", "cleaned.*")
    )


def _doc_key_struct(prefix: str = "") -> Column:
    return struct(f"{prefix}doc_id", f"{prefix}text_hash").alias("doc")


def _find_repeat_occurrences(
    occurrences: DataFrame, key: list[str], *extra_cols: str
) -> DataFrame:
    """Return all but the earliest occurrence of each key.

    Adds `first`, the earliest occurrence, and `cut_from`, the offset at which removal can start.
    """
    order_cols = ["rank", "doc_id", "text_hash", "start", "end"]
    with_first = with_window_measures(
        occurrences,
        {"first": group_min(struct(*order_cols, *extra_cols))},
        [asc("doc_id"), asc("start")],
        per=key,
    )
    # If a duplicate overlaps the earliest occurrence, leave the overlapping part intact.
    cut_from = greatest(
        "start", when(_doc_key_struct("first.") == _doc_key_struct(), col("first.end"))
    )
    return materialize(
        with_first.withColumn("cut_from", cut_from).filter(cut_from < col("end"))
    )


def _expand_bundles_to_runs(
    bundles: DataFrame, texts: DataFrame, units: DedupUnits
) -> DataFrame:
    """Return the runs of the given bundles and of the earliest bundles with the same anchors."""
    bundle_structs = (
        struct(
            f"{prefix}rank",
            _doc_key_struct(prefix),
            struct(f"{prefix}start", f"{prefix}end").alias("span"),
        )
        for prefix in ("", "first.")
    )
    spans_by_doc = (
        bundles.select(inline(array(*bundle_structs)))
        .groupBy("doc")
        .agg(F.min("rank").alias("rank"), collect_set("span").alias("spans"))
    )
    runs = make_batch_udf(units.runs, pa.list_(_UNIT))("text", "spans").alias("runs")
    hashed = materialize(texts.join(spans_by_doc, "doc").select("rank", "doc", runs))
    return hashed.select("rank", "doc.*", inline("runs"))


def _filter_by_document_frequency(
    duplicates: DataFrame, min_documents: int
) -> DataFrame:
    """Keep duplicates of units found in at least `min_documents` documents, including the first."""
    frequent_digests = (
        duplicates.filter(_doc_key_struct() != _doc_key_struct("first."))
        .groupBy(*_DIGEST)
        .agg(count_distinct(_doc_key_struct()).alias("others"))
        .filter(col("others") + 1 >= min_documents)
    )
    return salted_join(
        duplicates, frequent_digests, _DIGEST, "semi", spread_by="doc_id"
    )


def _normalize_words(text: str) -> list[str]:
    return normalize("NFKC", text).casefold().split()


def _compute_digest(content: np.ndarray) -> tuple[int, int]:
    digest = xxh3_128_intdigest(content)
    return (digest >> 64) - 2**63, digest % 2**32 - 2**31


def _hash_normalized_forms(normalized_words: list[str]) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, normalized_words), np.uint64, len(normalized_words)
    )


def _hash_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word's normalised form and whether that form contains a space.

    Spaces must be the only whitespace in `text`. Each distinct word is normalised and hashed once.
    """
    words = pc.ascii_split_whitespace(pa.array([text])).flatten()
    words = words.filter(pc.not_equal(words, "")).dictionary_encode()
    distinct_words = pa.ListArray.from_arrays(
        [0, len(words.dictionary)], words.dictionary
    )
    vocabulary = pc.binary_join(distinct_words, " ")[0].as_py()
    normalized_words = _normalize_words(vocabulary)
    is_multiword = np.zeros(len(words.dictionary), bool)
    # A few characters normalise to a sequence that contains a space.
    if len(normalized_words) != len(words.dictionary):
        normalized_words = [
            " ".join(_normalize_words(word)) for word in vocabulary.split()
        ]
        is_multiword = np.array([" " in word for word in normalized_words])
    word_ids = words.indices.to_numpy()
    return _hash_normalized_forms(normalized_words)[word_ids], is_multiword[word_ids]


def _word_ranges_between_breaks(
    delimiter: re.Pattern, words: _WordIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text on `delimiter` and return the blocks' start and exclusive stop word indices."""
    block_starts = words.starts.searchsorted(
        [match.end() for match in delimiter.finditer(words.text)]
    )
    boundaries = np.union1d(words.bounds, block_starts)
    return boundaries[:-1], boundaries[1:]


def _to_global_offsets(
    spans: pa.ListArray, text_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert per-text spans to start and end offsets in the concatenated text."""
    shifts = text_offsets[:-1].repeat(spans.value_lengths().fill_null(0))
    return tuple(spans.flatten().field(name).to_numpy() + shifts for name in _SPAN)


def _remove_spans_batch(
    texts: list[str], cuts: pa.ListArray
) -> list[tuple[str, int, list[tuple]]]:
    """Remove the sorted `cuts` from each text. Most overlap the previous cut, so merge them first."""
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    starts, ends = _to_global_offsets(cuts, text_offsets)
    group_starts = np.flatnonzero(starts > np.maximum.accumulate(np.r_[-1, ends])[:-1])
    start, end, doc_id = cuts.flatten().flatten()
    end = np.maximum.reduceat(end.to_numpy(), group_starts).tolist()
    merged = list(
        zip(
            start.take(group_starts).to_pylist(),
            end,
            doc_id.take(group_starts).to_pylist(),
        )
    )
    bounds = pairwise(starts[group_starts].searchsorted(text_offsets))
    return [
        _remove_spans(text, merged[first:stop])
        for text, (first, stop) in zip(texts, bounds)
    ]


def _remove_spans(text: str, cuts: list[tuple]) -> tuple[str, int, list[tuple]]:
    merged: list[tuple] = []
    for start, end, doc_id in cuts:
        if merged and not text[merged[-1][1] : start].strip():
            start, prev_end, doc_id = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end, doc_id))
    boundaries = [
        0,
        *(offset for start, end, _ in merged for offset in (start, end)),
        len(text),
    ]
    cleaned_text = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return cleaned_text, len(text) - len(cleaned_text), merged
