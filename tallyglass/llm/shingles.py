"""Word shingle hashing."""

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

SEED = 42

_MEGABYTE_CHUNK_PATTERN = re.compile(rb"(?s).{1,1000000}\S*")


def iter_shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hash of every `width`-word shingle, in order and in bounded batches.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined with a single space. A text
    with fewer than `width` words produces one shingle, and a text without words produces none.
    """
    words: list[bytes] = []
    is_short = True
    for chunk in _MEGABYTE_CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= width:
            yield _hash_shingles(zip(*(words[offset:] for offset in range(width))))
            words, is_short = words[len(words) - width + 1 :], False
    if is_short and words:
        yield _hash_shingles([words])


def _hash_shingles(shingles: Iterable[Iterable[bytes]]) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
