"""Document scoring with language models trained on the same corpus.

Both models grow with the corpus, so neither is broadcast, and joining on one row per byte would be
far too expensive. Instead, documents are packed into blocks of a few megabytes. Each block lists
its distinct byte n-grams and words with their training counts. Spark aggregates those counts into
the models, then joins each block to only the model entries it needs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, bitwise_not, col, count, lit, posexplode

from tallyglass.llm.batches import rebatch_by_bytes
from tallyglass.llm.context_tree import MAX_DEPTH, compute_code_lengths
from tallyglass.llm.documents import sanitized_text
from tallyglass.scratch import materialize

BLOCK_BYTES = 8 * 2**20

# Left padding and end-of-text marker. Neither byte occurs in valid UTF-8.
_PADDING, _END = 0xFE, 0xFF
_MAX_NGRAMS_PER_CHUNK = 2**21
# Sum costs as fixed-point integers so that scores do not depend on block boundaries.
_FIXED_POINT_SCALE = 2**28

_BLOCK_SCHEMA = (
    "block bigint, documents binary, grams array<bigint>, gram_counts array<bigint>,"
    " words array<string>, word_counts array<bigint>"
)
_SCORES_SCHEMA = (
    "doc_id bigint, trained_on boolean, n_bytes bigint, score double, bits_per_byte double,"
    " n_tokens bigint, n_known bigint, base_score double"
)


def score_documents(
    docs: DataFrame,
    *,
    train: Column | None = None,
    depth: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every row with two models trained on the rows where `train` is true (default: all).

    ASCII letters are lowercased first. In addition to `doc_id` and `trained_on`, each row has:

    - `score`: the log10 probability of its `n_bytes` bytes plus an end marker under context-tree
      weighting with up to `depth` bytes of context. `bits_per_byte` is their mean code length.
    - `base_score`: its log10 probability under a baseline unigram model with add-one smoothing.
      `n_tokens` counts its words, split on ASCII whitespace, plus an end token. `n_known` counts
      those that occur in the training data, which has `train_tokens` tokens in total.

    An empty text consists of only the end marker. Duplicate rows are each trained on and scored.
    With no training data, every byte costs eight bits and `base_score` is 0.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    trained_on = lit(True) if train is None else train.eqNullSafe(True)
    rows = docs.select(
        col("doc_id").cast("bigint"), trained_on.alias("trained_on"), sanitized_text()
    )
    packed = rows.mapInArrow(
        partial(_pack_blocks, depth=depth, limit=block_bytes), _BLOCK_SCHEMA
    )
    blocks = materialize(packed, compression="zstd")

    ngrams = _explode_block_counts(blocks, "gram")
    costs = compute_code_lengths(_sum_counts(ngrams, "gram"), depth).select(
        "gram", F.round(col("bits") * _FIXED_POINT_SCALE).cast("bigint").alias("value")
    )
    ngram_entries = _entries(ngrams.join(costs, "gram"))

    words = _explode_block_counts(blocks, "word")
    vocabulary = _sum_counts(words.filter(col("count") > 0), "word").toDF(
        "word", "value"
    )
    vocab_size, train_tokens = vocabulary.agg(count("*"), F.sum("value")).first()
    train_tokens = train_tokens or 0
    # Word slots count down from -1 so that n-gram and word entries can share one narrow table.
    word_entries = _entries(
        words.join(vocabulary, "word").withColumn("slot", bitwise_not("slot"))
    )

    def score_block(block: pa.Table, block_entries: pa.Table) -> pa.Table:
        return _score_block(block, block_entries, depth, train_tokens + vocab_size + 1)

    return (
        blocks.select("block", "documents", "grams")
        .groupBy("block")
        .cogroup(ngram_entries.union(word_entries).groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
        .withColumn("train_tokens", lit(train_tokens).cast("bigint"))
    )


def _explode_block_counts(blocks: DataFrame, kind: str) -> DataFrame:
    """Explode each block's n-grams or words, with their list index (`slot`) and training `count`."""
    zipped = arrays_zip(f"{kind}s", f"{kind}_counts")
    return blocks.select("block", posexplode(zipped).alias("slot", "entry")).select(
        "block",
        "slot",
        col(f"entry.{kind}s").alias(kind),
        col(f"entry.{kind}_counts").alias("count"),
    )


def _sum_counts(block_counts: DataFrame, kind: str) -> DataFrame:
    return materialize(block_counts.groupBy(kind).agg(F.sum("count").alias("count")))


def _entries(joined: DataFrame) -> DataFrame:
    return materialize(joined.select("block", "slot", "value"), compression="zstd")


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], depth: int, limit: int
) -> Iterator[pa.RecordBatch]:
    for block_index, rows in enumerate(rebatch_by_bytes(batches, limit)):
        texts = pc.ascii_lower(rows["text"])
        trained_on = rows["trained_on"].to_numpy(zero_copy_only=False)
        words, word_slots, doc_indices = _words(texts)
        word_counts = np.bincount(
            word_slots[trained_on[doc_indices]], minlength=len(words)
        )
        ngrams, ngram_counts = _count_ngrams(texts, trained_on, depth)
        list_cols = dict(
            grams=ngrams, gram_counts=ngram_counts, words=words, word_counts=word_counts
        )
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_index],
                "documents": [_serialize_compressed(rows.set_column(2, "text", texts))],
                **{
                    name: pa.ListArray.from_arrays([0, len(v)], v)
                    for name, v in list_cols.items()
                },
            }
        )


def _serialize_compressed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary and each token's dictionary and text indices. The end token is ''."""
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(texts.cast("string"), "", " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    encoded = tokens.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        tokens.value_parent_indices().to_numpy(),
    )


def _iter_ngram_chunks(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's distinct n-grams, each position's index into them, and the text offsets.

    The offsets give the position at which each text starts. Padding bytes also produce n-grams,
    which have zero cost.
    """
    padding = bytes([_PADDING] * depth)
    end_marker = bytes([_END])
    framed = pc.binary_join_element_wise(padding, texts.cast("binary"), end_marker, b"")
    starts = np.r_[0, np.cumsum(pc.binary_length(framed).to_numpy())]
    stream = np.frombuffer(
        padding + framed.buffers()[2][: starts[-1]].to_pybytes() + bytes(8), "u1"
    )
    for start in range(0, starts[-1], _MAX_NGRAMS_PER_CHUNK):
        length = min(_MAX_NGRAMS_PER_CHUNK, starts[-1] - start)
        byte_windows = np.ndarray(length, ">u8", stream, offset=start, strides=1)
        encoded = pa.array(
            (byte_windows >> 8 * (7 - depth)).view(np.int64)
        ).dictionary_encode()
        offsets = np.clip(starts - start, 0, length)
        yield encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), offsets


def _count_ngrams(
    texts: pa.Array, trained_on: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    ngrams = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for chunk_ngrams, slots, offsets in _iter_ngram_chunks(texts, depth):
        chunk_counts = np.bincount(
            slots[np.repeat(trained_on, np.diff(offsets))], minlength=len(chunk_ngrams)
        )
        ngrams, inverse = np.unique(np.r_[ngrams, chunk_ngrams], return_inverse=True)
        counts = np.bincount(inverse, np.r_[counts, chunk_counts]).astype(np.int64)
    is_text = ngrams & 255 != _PADDING
    return ngrams[is_text], counts[is_text]


def _score_block(
    block: pa.Table, entries: pa.Table, depth: int, smoothed_total: int
) -> pa.Table:
    rows = pa.ipc.open_stream(block["documents"][0].as_buffer()).read_next_batch()
    texts = rows["text"]
    block_ngrams = block["grams"][0].values.to_numpy()
    words, word_slots, doc_indices = _words(texts)
    values = np.zeros(len(block_ngrams) + len(words), np.int64)
    values[entries["slot"].to_numpy()] = entries["value"].to_numpy()
    costs = values[: len(block_ngrams)]
    counts = values[len(block_ngrams) :][::-1]

    doc_costs = np.zeros(len(rows), np.int64)
    for ngrams, slots, offsets in _iter_ngram_chunks(texts, depth):
        chunk_costs = costs.take(np.searchsorted(block_ngrams, ngrams), mode="clip") * (
            ngrams & 255 != _PADDING
        )
        docs_in_chunk = np.flatnonzero(np.diff(offsets))
        doc_costs[docs_in_chunk] += np.add.reduceat(
            chunk_costs[slots], offsets[docs_in_chunk]
        )
    bits = doc_costs / _FIXED_POINT_SCALE
    n_bytes = pc.binary_length(texts).to_numpy().astype(np.int64)
    log_probs = np.log10((counts + 1) / smoothed_total)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "trained_on": rows["trained_on"],
            "n_bytes": n_bytes,
            "score": -bits * math.log10(2),
            "bits_per_byte": bits / (n_bytes + 1),
            "n_tokens": np.bincount(doc_indices),
            "n_known": np.bincount(
                doc_indices[counts[word_slots] > 0], minlength=len(rows)
            ),
            "base_score": np.bincount(doc_indices, log_probs[word_slots]),
        }
    )
