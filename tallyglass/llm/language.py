"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical
k-means fits a few centroids per language to cover its scripts or registers. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that is too low.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at

from tallyglass.functions.constants import typed_literal
from tallyglass.llm.batches import make_row_udf
from tallyglass.llm.documents import hash_to_unit_interval, sanitized_text
from tallyglass.operators.sorting import asc, top_k

UNDETERMINED = "und"
# These limit the size of the broadcast model. Each centroid takes 256 kB.
NUM_FEATURES = 2**16
MAX_CENTROIDS = 1024

_MAX_NGRAM_LENGTH = 4
_MAX_CHARS_PER_CHUNK = 2**20
_FIBONACCI_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_IS_LETTER = np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))
_KMEANS_ITERATIONS = 8
_MIN_CLUSTER_SIZE_RATIO = 0.05

_FEATURE_COUNTS_TYPE = pa.struct(
    {"features": pa.list_(pa.int32()), "counts": pa.list_(pa.int64())}
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

SparseVector = tuple[np.ndarray, np.ndarray]


class LanguageModel(NamedTuple):
    """IDF weights, a matrix with one centroid per column, and each centroid's language.

    A sample of n grams drawn from a centroid's own distribution has a cosine similarity to that
    centroid of about 1 / sqrt(1 + `scatter` / n).
    """

    idf: np.ndarray
    centroids: np.ndarray
    scatter: np.ndarray
    languages: list[str]

    def classify(self, text: str, min_cosine_ratio: float) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity, and a rejection flag."""
        features, counts = ngram_counts(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = _l2_normalize(counts * self.idf[features]) @ self.centroids.take(
            features, axis=0
        )
        nearest = cosines.argmax()
        cosine = min(float(cosines[nearest]), 1.0)
        expected = (1 + self.scatter[nearest] / counts.sum()) ** -0.5
        return (
            self.languages[nearest],
            cosine,
            bool(cosine < min_cosine_ratio * expected),
        )


def fit_language_model(
    docs: DataFrame, *, clusters: int = 4, sample_size: int = 1000
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`.

    Document frequencies are computed over all such rows. Each language gets up to `clusters`
    centroids, fitted on a hash-based sample of at most `sample_size` of its rows.
    """
    labelled = docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        "lang", sanitized_text(), hash_to_unit_interval("doc_id", "text").alias("lot")
    )
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_CENTROIDS + 1).collect()
    )
    if len(lang_counts) * clusters > MAX_CENTROIDS:
        raise ValueError(f"languages times clusters must not exceed {MAX_CENTROIDS}")

    partial_counts = labelled.select("text").mapInArrow(
        _count_document_frequencies, "feature bigint, holders bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freq = np.bincount(
        totals["feature"].to_numpy(), totals["holders"].to_numpy(), NUM_FEATURES
    )
    idf = (np.log((1 + sum(lang_counts.values())) / (1 + doc_freq)) + 1).astype(
        np.float32
    )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        vectors = []
        for row in sample.sort_by("lot")["grams"]:
            features, counts = (
                row[name].values.to_numpy() for name in _FEATURE_COUNTS_TYPE.names
            )
            if len(features):
                vectors.append((features, _l2_normalize(counts * idf[features])))
        centroids = pa.array(
            list(_spherical_kmeans(vectors, clusters)), pa.list_(pa.float32())
        )
        cluster_ids = np.arange(len(centroids))
        return pa.table(
            {
                "lang": sample["lang"][: len(cluster_ids)],
                "n": cluster_ids,
                "vector": centroids,
            }
        )

    # Prefilter on the sampling hash (`lot`) so that top-k does not have to rank the whole corpus.
    lang_count = element_at(
        typed_literal(lang_counts, "map<string,bigint>"), col("lang")
    )
    prefiltered = labelled.filter(col("lot") * lang_count < 2 * sample_size + 20)
    fitted = (
        top_k(prefiltered, [asc("lot")], sample_size, per=["lang"])
        .select(
            "lang",
            "lot",
            make_row_udf(ngram_counts, _FEATURE_COUNTS_TYPE)("text").alias("grams"),
        )
        .groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, n bigint, vector array<float>")
        .toArrow()
        .sort_by([("lang", "ascending"), ("n", "ascending")])
    )
    centroids = (
        fitted["vector"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_FEATURES)
    )
    scatter = (centroids * idf).sum(axis=1) * (centroids / idf).sum(axis=1)
    return LanguageModel(idf, centroids.T.copy(), scatter, fitted["lang"].to_pylist())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_cosine_ratio: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (cosine similarity) and `rejected` for each row.

    Sampling noise alone puts short texts far from every centroid, so the threshold depends on
    length: a text is rejected if its score is below `min_cosine_ratio` times the expected score for
    a text of that length and language. Rejected texts still get the nearest language, and ties go
    to the language that sorts first. If the text has no letters or the model is empty, the result
    is `und` with score 0 and the row is rejected.
    """
    predictions = docs.select(
        "doc_id", _predict_language(docs, model, min_cosine_ratio).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def drop_unidentified_languages(
    docs: DataFrame, model: LanguageModel, min_cosine_ratio: float = 0.5
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, leaving all columns unchanged."""
    return docs.filter(~_predict_language(docs, model, min_cosine_ratio)["rejected"])


def ngram_counts(text: str) -> SparseVector:
    """Return the hashed feature indices and counts of a text's character 2- to 4-grams.

    The text is lowercased, and each run of non-letters is collapsed into a single separator.
    """
    if len(text) > _MAX_CHARS_PER_CHUNK:
        total = np.zeros(NUM_FEATURES, np.int64)
        for start in range(0, len(text), _MAX_CHARS_PER_CHUNK):
            features, counts = ngram_counts(text[start : start + _MAX_CHARS_PER_CHUNK])
            total[features] += counts
        return np.flatnonzero(total).astype(np.int32), total[total > 0]

    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = _IS_LETTER.take(code_points)
    keep_mask = np.ones(len(code_points), bool)
    keep_mask[1:] = is_letter[1:] | is_letter[:-1]
    symbols = (code_points * is_letter + np.uint32(1))[keep_mask]
    hashes = [symbols * _FIBONACCI_HASH_MULTIPLIER]
    for shift in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ symbols[shift:]) * _FIBONACCI_HASH_MULTIPLIER)
    return np.unique(
        (np.concatenate(hashes[1:]) >> 16).view(np.int32), return_counts=True
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, min_cosine_ratio: float
) -> Column:
    # Broadcast variables pickle classes by reference, so broadcast the model as a plain tuple.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def classify(text: str) -> tuple[str, float, bool]:
        return LanguageModel(*broadcast_model.value).classify(text, min_cosine_ratio)

    return make_row_udf(classify, _PREDICTION_TYPE)(sanitized_text())


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freq = np.zeros(NUM_FEATURES, np.int64)
    for batch in batches:
        for text in batch["text"]:
            doc_freq[ngram_counts(text.as_py())[0]] += 1
    yield pa.record_batch(
        {"feature": np.flatnonzero(doc_freq), "holders": doc_freq[doc_freq > 0]}
    )


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return (vector / np.linalg.norm(vector, axis=-1, keepdims=True)).astype(np.float32)


def _spherical_kmeans(vectors: list[SparseVector], clusters: int) -> np.ndarray:
    """Return one unit centroid per row. Tiny clusters are dropped so outliers get no centroid."""
    seeds = sorted(vectors[: 2 * clusters], key=lambda vector: -len(vector[0]))[
        :clusters
    ]
    centroids = _compute_centroids(seeds, np.arange(len(seeds)))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = [
            (centroids[:, features] @ weights).argmax() for features, weights in vectors
        ]
        centroids = _compute_centroids(vectors, np.array(assignments, int))
    return centroids


def _compute_centroids(
    vectors: list[SparseVector], assignments: np.ndarray
) -> np.ndarray:
    sizes = np.bincount(assignments)
    sums = np.zeros((len(sizes), NUM_FEATURES), np.float32)
    for (features, weights), cluster in zip(vectors, assignments):
        sums[cluster, features] += weights
    return _l2_normalize(sums[sizes >= _MIN_CLUSTER_SIZE_RATIO * sizes.max(initial=1)])
