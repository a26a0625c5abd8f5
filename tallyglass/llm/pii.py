"""Detect and mask PII with a semi-Markov conditional random field (semi-CRF).

The model scores each candidate segment using span-level features, such as shape, check digit and
preceding words, and predicts boundaries and entity types jointly. This catches PII that fixed
patterns miss: national phone formats, adjacent numbers, obfuscated addresses, names and
credentials. Pattern matches are always reported as well.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyglass.llm.batches import make_batch_udf, make_row_udf
from tallyglass.llm.documents import sanitized_text
from tallyglass.llm.pii_features import (
    LONGEST_ENTITY,
    Tokens,
    compute_inner_score_bounds,
)
from tallyglass.llm.pii_patterns import KINDS, Span, find_pattern_spans
from tallyglass.llm.semi_crf import NUM_FEATURES, Example, Segment, SemiCrf, train

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)

Finding = tuple[str, int, int, bool]


def fit_tagger(
    examples: DataFrame, *, max_examples: int = 20_000, shards: int = 4, epochs: int = 5
) -> SemiCrf:
    """Train a tagger on at most `max_examples` rows of `text` and `spans` (kind, start, end).

    Each of the `shards` tasks trains on one partition, and their weights are averaged. A span is
    ignored unless it has a known kind, aligns with token boundaries and covers at most
    `LONGEST_ENTITY` tokens.
    """
    row_hash = xxhash64("text", "spans").alias("lot")
    sample = (
        examples.select(sanitized_text(), "spans", row_hash)
        .orderBy("lot")
        .limit(max_examples)
    )
    weight_sums = (
        sample.repartitionById(shards, pmod("lot", lit(shards)).cast("int"))
        .sortWithinPartitions("lot")
        .mapInArrow(partial(_train_shard, epochs=epochs), "cell bigint, weight float")
        .groupBy("cell")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    flat_weights = np.zeros((NUM_FEATURES + len(KINDS)) * len(KINDS) + 1, np.float32)
    flat_weights[weight_sums["cell"].to_numpy()] = weight_sums["weight"].to_numpy()
    mean_weights = flat_weights[:-1].reshape(-1, len(KINDS)) / max(flat_weights[-1], 1)
    return SemiCrf(mean_weights[:NUM_FEATURES], mean_weights[NUM_FEATURES:])


def detect_pii(docs: DataFrame, tagger: SemiCrf) -> DataFrame:
    """Return `doc_id`, `text` and the detected PII `spans` for each row.

    Each span has `kind`, `start`, `end` and `by_pattern`. Spans are sorted by kind in `KINDS`
    order, then by start. Predicted spans never overlap each other or a pattern match. An empty text
    yields an empty list.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tuple(tagger), compute_inner_score_bounds(tagger))
    )

    def detect_spans(texts: list[str]) -> list[list[Finding]]:
        model_params, score_bounds = broadcast_model.value
        return find_pii_spans_batch(texts, SemiCrf(*model_params), score_bounds)

    detect_udf = make_batch_udf(detect_spans, pa.list_(_FINDING_TYPE))
    return docs.select("doc_id", sanitized_text()).withColumn(
        "spans", detect_udf("text")
    )


def mask_pii(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as [EMAIL], merging any overlaps."""
    return make_row_udf(_mask_spans, pa.string())(text, spans)


def find_pii_spans(
    text: str, tagger: SemiCrf, score_bounds: np.ndarray | None = None
) -> list[Finding]:
    """Return the PII spans of a single text, in the same format and order as `detect_pii`.

    Passing `score_bounds` from `compute_inner_score_bounds` is faster and gives the same result.
    """
    return find_pii_spans_batch([text], tagger, score_bounds)[0]


def find_pii_spans_batch(
    texts: Sequence[str], tagger: SemiCrf, score_bounds: np.ndarray | None = None
) -> list[list[Finding]]:
    """Return the PII spans of each text. Much faster than calling `find_pii_spans` per text."""
    return list(
        map(
            _merge_with_pattern_spans,
            texts,
            predict_entity_spans(Tokens(*texts), tagger, score_bounds),
        )
    )


def predict_entity_spans(
    tokens: Tokens, tagger: SemiCrf, score_bounds: np.ndarray | None = None
) -> list[list[Span]]:
    """Return the entity spans of the highest-scoring segmentation of each text in `tokens`."""
    candidate_starts = (
        None if score_bounds is None else tokens.viable_firsts(tagger, score_bounds)
    )
    best_segments = tagger.decode(
        tokens.feature_blocks(candidate_starts),
        len(tokens),
        candidate_starts,
        tokens.stops,
    )
    spans = [[] for _ in tokens.texts]
    for start, end, kind in best_segments:
        span = Span(KINDS[kind], int(tokens.starts[start]), int(tokens.ends[end - 1]))
        spans[tokens.owners[start]].append(span)
    return spans


def _merge_with_pattern_spans(text: str, tagged: list[Span]) -> list[Finding]:
    """Return all pattern matches in a text, plus the `tagged` spans that overlap none of them."""
    pattern_spans = sorted(find_pattern_spans(text), key=lambda span: span.start)
    running_max_end = list(accumulate((span.end for span in pattern_spans), max))
    findings = [(*span, True) for span in pattern_spans]
    for span in tagged:
        candidate_index = bisect_right(running_max_end, span.start)
        if (
            candidate_index == len(pattern_spans)
            or pattern_spans[candidate_index].start >= span.end
        ):
            findings.append((*span, False))
    return sorted(findings, key=lambda finding: (KINDS.index(finding[0]), finding[1]))


def _train_shard(
    batches: Iterable[pa.RecordBatch], epochs: int
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield its non-zero weights, keyed by flat index (`cell`).

    A trailing entry of 1 is appended so that summing the results also counts the non-empty shards.
    """
    examples = [
        e
        for batch in batches
        for row in batch.to_pylist()
        for e in _to_training_examples(row)
    ]
    if examples:
        flat_weights = np.r_[
            np.vstack(train(examples, len(KINDS), epochs)).ravel(), np.float32(1)
        ]
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(flat_weights),
                "weight": flat_weights[flat_weights != 0],
            }
        )


def _to_training_examples(row: dict) -> Iterator[Example]:
    if tokens := Tokens(row["text"]):
        start_to_token = {
            start: index for index, start in enumerate(tokens.starts.tolist())
        }
        end_to_token = {
            end: index + 1 for index, end in enumerate(tokens.ends.tolist())
        }
        segments = (
            Segment(
                start_to_token[span["start"]],
                end_to_token[span["end"]],
                KINDS.index(span["kind"]),
            )
            for span in filter(None, row["spans"] or ())
            if span["start"] in start_to_token
            and span["end"] in end_to_token
            and span["kind"] in KINDS
        )
        valid_segments = [
            segment
            for segment in segments
            if 0 < segment.end - segment.start <= LONGEST_ENTITY
        ]
        yield np.concatenate(list(tokens.feature_blocks())), valid_segments


def _mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join(parts) + text[position:]
