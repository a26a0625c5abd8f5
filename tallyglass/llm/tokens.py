"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tallyglass.llm.batches import rebatch_by_bytes
from tallyglass.llm.documents import sanitized_text

TOKEN_ID = np.dtype("<u4")
REMEMBERED_BYTES = 32 * 2**20

_BLOCK_BYTES = 2 * 2**20
_WORDS_AT_ONCE = 256

_PIECE = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Each output row has `doc_id`, a zero-based `piece` index, its token offset as `start`, its
    `length`, and its `ids` as little-endian 32-bit integers. Only a document's first piece can be
    shorter than `capacity`. An empty text produces one piece of length 1, and duplicate rows produce
    duplicate pieces. The tokenizer file is read on the driver; executors do not need it.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    eos_bytes = np.array([end_id], TOKEN_ID).tobytes()

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
            pieces = [
                (doc_id, *piece)
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
                )
                for piece in _split_token_ids(ids.tobytes() + eos_bytes, capacity)
            ]
            yield pa.record_batch(list(zip(*pieces)), _PIECE)

    texts_df = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    return texts_df.mapInArrow(tokenize_partition, from_arrow_schema(_PIECE))


class CachingEncoder:
    """A tokenizer wrapper with a size-bounded cache of token ids per word.

    A plain byte-level tokenizer never merges a word with the whitespace after it, so a text can be
    encoded word by word, each with its leading whitespace. Other tokenizers bypass the cache and
    encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._works_by_word = _works_by_word(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        if not self._works_by_word:
            return [np.array(self._ids([text]), TOKEN_ID) for text in texts.to_pylist()]
        words, first_word_indices = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        ids = self._word_ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices[1:]]
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses. Words must be distinct."""
        if self._words.nbytes + self._word_ids.nbytes > REMEMBERED_BYTES:
            # Evict the newer half. Words are cached in first-seen order, so frequent ones tend to stay.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(len(new_words)) + len(self._words)
        encoded = map(self._ids, batched(new_words.to_pylist(), _WORDS_AT_ONCE))
        ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID)
        byte_ends = pc.binary_length(new_words).to_numpy().cumsum()
        token_ends = np.searchsorted(
            self._token_bytes[ids].cumsum(), byte_ends, "right"
        )
        new_ids = pa.ListArray.from_arrays(np.r_[0, token_ends], ids)
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return cache_indices

    def _ids(self, parts: Sequence[str]) -> list[int]:
        """Encode each string independently and return the concatenated token ids."""
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self._tokenizer.encode_batch_fast([list(parts)], **options)[0].ids


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at each space or newline after a word. Return the words and each text's first word index."""
    sizes = pc.binary_length(texts).to_numpy()
    data = np.frombuffer(b"".join(text.as_buffer() for text in texts), np.uint8)
    separators = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    last, second_last, third_last = (
        data.take(separators - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2 or three starting with E1 to E3.
    is_word_end = (last > ord(" ")) & (second_last != 0xC2) & (third_last - 0xE1 > 2)
    starts = sizes.cumsum() - sizes
    offsets = np.sort(
        np.r_[starts, separators[is_word_end], len(data)].astype(np.int32)
    )
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, starts)


def _works_by_word(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("continuing_subword_prefix")
        and not definition["model"].get("end_of_word_suffix")
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


def _split_token_ids(
    ids: bytes, capacity: int
) -> Iterator[tuple[int, int, int, bytes]]:
    num_tokens = len(ids) // TOKEN_ID.itemsize
    boundaries = [0, *range((num_tokens - 1) % capacity + 1, num_tokens + 1, capacity)]
    for piece, (start, end) in enumerate(pairwise(boundaries)):
        yield piece, start, end - start, ids[
            start * TOKEN_ID.itemsize : end * TOKEN_ID.itemsize
        ]
