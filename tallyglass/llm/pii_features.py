"""Tokenization and segment-level feature extraction for candidate PII entities."""

from collections.abc import Iterator
from functools import cache
from sys import maxunicode
from zlib import crc32

import numpy as np
import pandas as pd

from tallyglass.llm.batches import concat_texts
from tallyglass.llm.pii_patterns import luhn_sum
from tallyglass.llm.semi_crf import NUM_FEATURES, SemiCrf

LONGEST_ENTITY = 16
# Trigger words: titles that precede a person's name, and street name suffixes.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra", "Dear")
STREETS = ("Street", "Avenue", "Road", "Lane", "Drive", "Boulevard")

_ANNOUNCERS = [crc32(word.lower().encode()) for word in (*TITLES, *STREETS)]
# Character classes. A numeral is any alphanumeric character that is not a letter.
_SPACE = 0
_MARK = 1
_NUMERAL = 2
_LOWER = 4
_UPPER = 8
_TITLE_CASE = 16
_CASELESS = 32
_LONG_WORD = 16
_MARKS = "@.-:(),+/_["
_CONTEXT = 4
_STARTS_AT_ONCE = 2048
# For segments without a numeric token, each shape template hashes into a dedicated index range. Its
# values are too many to enumerate, but the maximum weight in the range is an upper bound for them all.
_RANGE = 2**14
_SHARED = NUM_FEATURES - 3 * _RANGE
_OWN_RANGES = np.arange(_SHARED, NUM_FEATURES, _RANGE, np.int32).reshape(-1, 1, 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BY_POSITION = np.cumprod(np.full(LONGEST_ENTITY, _MIX))


class Tokens:
    """A batch of texts tokenized into alphanumeric runs and single punctuation marks.

    Tokens are indexed across all texts, with padding tokens in between so that context features do
    not leak between texts. For each token, `owners` holds the index of its text, `starts` and `ends`
    its offsets in that text, and `stops` the index just past that text's last token.
    """

    def __init__(self, *texts: str):
        self.texts = texts
        joined, code_points, text_offsets = concat_texts(texts)
        starts, ends, attributes = _tokenize(joined, code_points)
        token_counts = np.diff(starts.searchsorted(text_offsets))
        self.owners = np.arange(len(texts)).repeat(token_counts + _CONTEXT)[:-_CONTEXT]
        self.stops = (np.cumsum(token_counts + _CONTEXT) - _CONTEXT)[self.owners]
        token_mask = np.arange(len(self.stops)) < self.stops
        self.starts, self.ends = np.zeros((2, len(token_mask)), int)
        text_offsets = text_offsets[:-1].repeat(token_counts)
        self.starts[token_mask], self.ends[token_mask] = (
            starts - text_offsets,
            ends - text_offsets,
        )

        columns = np.zeros(
            (len(attributes), _CONTEXT + len(self) + LONGEST_ENTITY), np.uint64
        )
        # Padding tokens have every attribute zeroed except the gap (preceding whitespace).
        columns[3] = crc32(b"\n")
        for column, attribute in zip(columns[:, _CONTEXT:-LONGEST_ENTITY], attributes):
            column[token_mask] = attribute
        self._traits = columns[:, _CONTEXT:]
        self._opening, self._closing = _boundary_features(columns)

    def __len__(self) -> int:
        return len(self.ends)

    def feature_blocks(
        self, start_indices: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield bounded blocks of features for the segments at `start_indices` (default: all tokens)."""
        start_indices = np.arange(len(self)) if start_indices is None else start_indices
        for offset in range(0, len(start_indices), _STARTS_AT_ONCE):
            first = start_indices[offset : offset + _STARTS_AT_ONCE, None]
            last = first + np.arange(LONGEST_ENTITY)
            inner_features = _inner_features(self._traits.take(last, axis=1))
            start_features = self._opening.take(first, axis=1).repeat(
                LONGEST_ENTITY, axis=2
            )
            end_features = self._closing.take(last, axis=1)
            yield np.concatenate(
                [inner_features, start_features, end_features]
            ).transpose(1, 2, 0)

    def viable_firsts(self, model: SemiCrf, inner_bounds: np.ndarray) -> np.ndarray:
        """Return the token indices left after pruning those that cannot start an entity in the best path.

        Boundary features are scored exactly, and inner features are bounded by
        `compute_inner_score_bounds`. The bounds do not hold for numeric tokens, so a start whose
        window contains one is never pruned.
        """
        viable = np.empty(len(self), bool)
        for offset in range(0, len(self), _STARTS_AT_ONCE):
            block = slice(offset, min(offset + _STARTS_AT_ONCE, len(self)))
            window = slice(offset, block.stop + LONGEST_ENTITY - 1)
            marks, digits = (
                _sliding_window_reduce(np.bitwise_or, row)
                for row in self._traits[4:6, window]
            )
            start_scores = model.weights.take(self._opening[:, block], axis=0).sum(
                axis=0
            )
            end_scores = model.weights.take(self._closing[:, window], axis=0).sum(
                axis=0
            )
            bounds = (
                start_scores
                + inner_bounds.take(marks, axis=0)
                + _sliding_window_reduce(np.maximum, end_scores)
            )
            viable[block] = (digits > 0) | model.could_be_chosen(bounds).any(axis=1)
        return np.flatnonzero(viable)


def compute_inner_score_bounds(model: SemiCrf) -> np.ndarray:
    """Compute upper bounds on the inner feature score of segments without a numeric token.

    The result is indexed by mark bitmask and entity kind. Each bound covers any subset of those marks.
    """
    num_bits = len(_MARKS) + 2
    marks = np.arange(2**num_bits, dtype=np.uint64)[:, None]
    gaps = np.arange(LONGEST_ENTITY, dtype=np.uint64)
    zero = np.zeros_like(marks)
    aggregates = _hash_features(
        _aggregate_feature_templates(marks, gaps, zero, zero),
        0,
        (len(marks), len(gaps)),
    )
    bounds = sum(model.weights[features] for features in aggregates).max(axis=1)
    for bit in range(num_bits):
        pairs = bounds.reshape(-1, 2, 2**bit, bounds.shape[-1])
        pairs[:, 1] = pairs.max(axis=1)
    shape_weights = model.weights[_SHARED:].reshape(len(_OWN_RANGES), _RANGE, -1)
    return bounds + shape_weights.max(axis=1).sum(axis=0)


def _sliding_window_reduce(combine: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Reduce each window of `LONGEST_ENTITY` consecutive rows with `combine` (maximum or bitwise OR)."""
    window_size = 1
    while step := min(window_size, LONGEST_ENTITY - window_size):
        values = combine(values[:-step], values[step:])
        window_size += step
    return values


@cache
def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    characters = np.arange(maxunicode + 1, dtype=np.uint32).view("U1")
    class_masks = {
        _SPACE: np.strings.isspace(characters),
        _MARK: ~np.strings.isalnum(characters),
        _NUMERAL: ~np.strings.isalpha(characters),
        _LOWER: np.strings.islower(characters),
        _UPPER: np.strings.isupper(characters),
        _TITLE_CASE: np.strings.istitle(characters),
    }
    return np.select(list(class_masks.values()), list(class_masks), _CASELESS).astype(
        np.uint8
    )


def _tokenize(
    text: str, code_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return token start offsets, end offsets and attributes. The text must be padded with whitespace."""
    classes = _build_character_classes().take(code_points)
    is_space = classes == _SPACE
    is_alphanumeric = classes > _MARK
    continues_token = is_alphanumeric[:-1] & is_alphanumeric[1:]
    starts = np.flatnonzero(~(is_space[1:] | continues_token)) + 1
    ends = np.flatnonzero(~(is_space[:-1] | continues_token)) + 1

    follows_space = is_space[starts - 1]
    gap = np.select(
        [code_points[starts - 1] == ord("\n"), follows_space],
        [crc32(b"\n"), crc32(b" ")],
    )
    delimited = np.insert(
        np.where(is_space, ord(" "), code_points), starts[~follows_space], ord(" ")
    )
    lowercase_tokens = delimited.tobytes().decode("utf-32-le").lower().encode().split()
    word = np.fromiter(map(crc32, lowercase_tokens), np.uint32, len(starts))

    # Compute the remaining attributes once per group of equivalent tokens. Marks are grouped by code
    # point, and plain words by letter classes and whether they are long. Other tokens get unique keys.
    class_bits = np.bitwise_or.reduceat(classes, starts)
    is_plain_word = (class_bits & (_MARK | _NUMERAL) == 0) & ~np.isin(word, _ANNOUNCERS)
    word_key = -2 * class_bits.astype(int) - (ends - starts >= _LONG_WORD)
    keys = np.select(
        [class_bits == _MARK, is_plain_word],
        [code_points[starts], word_key],
        maxunicode + starts,
    )
    group_ids, unique_keys = pd.factorize(keys)
    exemplars = np.empty(len(unique_keys), int)
    exemplars[group_ids] = np.arange(len(group_ids))
    tokens = (
        text[start:end]
        for start, end in zip(starts[exemplars].tolist(), ends[exemplars].tolist())
    )
    group_attributes = np.array(list(map(cache(_traits), tokens)), np.uint32).reshape(
        -1, 6
    )
    shape, coarse_shape, *aggregate_inputs = group_attributes.T.take(group_ids, axis=1)
    return starts, ends, [word, shape, coarse_shape, gap, *aggregate_inputs]


def _traits(token: str) -> tuple[int, ...]:
    """Return a token's shape hash, coarse shape hash, mark bit, digit count and two Luhn sums."""
    digits = token if token.isascii() and token.isdigit() else ""
    return (
        crc32(_shape(token).encode()),
        crc32(b"w" if token.isalnum() else token.encode()),
        2 << _MARKS.find(token) + 1 if not token.isalnum() else int(not digits),
        *(
            (len(digits), luhn_sum(digits), luhn_sum(digits + "0"))
            if digits
            else (0, 0, 0)
        ),
    )


def _shape(token: str) -> str:
    if token in TITLES or token in STREETS:
        return "title" if token in TITLES else "street"
    if token.isdecimal():
        return "9" * min(len(token), 20) + (
            "+" if len(token) == 3 and token > "255" else ""
        )
    if token.isalpha():
        case = "a" if token.islower() else "A" if token.isupper() else "Aa"
        return case + "+" * (len(token) >= _LONG_WORD)
    if token.isalnum():
        return "x" * (1 + (len(token) > 4) + (len(token) >= _LONG_WORD))
    return token


def _boundary_features(attributes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment start features and segment end features, each indexed by template and token."""
    word, shape, _, gap = attributes[:4, _CONTEXT:-1]
    prev_words = [attributes[0, _CONTEXT - n : -1 - n] for n in range(1, _CONTEXT + 1)]
    prev_shapes = [attributes[1, _CONTEXT - n : -1 - n] for n in (1, 2)]
    _, next_shape, _, next_gap = attributes[:4, _CONTEXT + 1 :]
    start_templates = [
        [prev_shapes[0], gap],
        prev_shapes,
        [prev_shapes[0], shape],
        [prev_words[0], shape],
        [word],
        prev_words[:2],
        *([prev_word] for prev_word in prev_words),
    ]
    end_templates = [[next_shape, next_gap], [shape, next_shape, next_gap], [word]]
    return _hash_features(start_templates, 1, word.shape), _hash_features(
        end_templates, 2, word.shape
    )


def _inner_features(attributes: np.ndarray) -> np.ndarray:
    """Return whole-segment features, indexed by template, start token and length minus one."""
    _, shape, coarse_shape, gap, mark, digits, luhn_even, luhn_odd = attributes
    inner_gap = gap * (np.arange(LONGEST_ENTITY) > 0)
    marks = np.bitwise_or.accumulate(mark, axis=1)
    has_letters = marks & 1
    digit_count = digits.cumsum(axis=1)
    # Whether the Luhn check doubles a digit depends on how many digits follow it in the segment.
    is_odd = digit_count % 2 == 1
    luhn = np.where(
        is_odd,
        np.where(is_odd, luhn_even, luhn_odd).cumsum(axis=1),
        np.where(is_odd, luhn_odd, luhn_even).cumsum(axis=1),
    )
    is_luhn_valid = (digit_count >= 15) & (luhn % 10 == 0) & (has_letters == 0)
    gaps = (inner_gap > 0).cumsum(axis=1, dtype=np.uint64)
    templates = [
        *_aggregate_feature_templates(marks, gaps, digit_count, is_luhn_valid),
        [((shape + inner_gap) * _BY_POSITION).cumsum(axis=1), is_luhn_valid],
        [((coarse_shape + inner_gap) * _BY_POSITION).cumsum(axis=1), has_letters],
        [shape[:, :1], shape],
    ]
    features = _hash_features(templates, 0, shape.shape)
    shape_features = features[-len(_OWN_RANGES) :]
    np.copyto(
        shape_features, _OWN_RANGES + shape_features % _RANGE, where=digit_count == 0
    )
    return features


def _aggregate_feature_templates(
    marks: np.ndarray,
    gaps: np.ndarray,
    digit_count: np.ndarray,
    is_luhn_valid: np.ndarray,
) -> list[list[np.ndarray]]:
    return [
        [is_luhn_valid],
        [marks, gaps],
        [marks, digit_count],
        [digit_count, marks & 1, is_luhn_valid],
    ]


def _hash_features(
    templates: list[list[np.ndarray]], family: int, size: tuple[int, ...]
) -> np.ndarray:
    """Hash each template's values to feature indices, seeded by `family` and the template's position."""
    hashes = np.empty((len(templates), *size), np.uint64)
    seeds = (np.arange(1, len(templates) + 1, dtype=np.uint64) + 256 * family) * _MIX
    for row, seed, (first, *rest) in zip(hashes, seeds, templates):
        mixed = (first ^ seed) * _MIX
        for part in rest:
            mixed = (mixed ^ mixed >> 29 ^ part) * _MIX
        row[...] = mixed
    return ((hashes >> 32) * _SHARED >> 32).astype(np.int32)
