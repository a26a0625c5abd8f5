"""Jobs that run the operators with production settings on a source folder's `documents` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from tallyglass.llm import exact_dedup, language, mixing, packing, pii, simhash, tokens
from tallyglass.llm.documents import in_fold, lower_ascii, read_documents
from tallyglass.llm.line_dedup import remove_similar_lines
from tallyglass.llm.lm_scoring import score_documents
from tallyglass.llm.passages import remove_repeated_passages
from tallyglass.llm.pii_examples import generate_synthetic_examples
from tallyglass.llm.pii_patterns import PATTERN_KINDS


def repeated_passage_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeats of passages of 30 or more words, and of common lines, from each document."""
    return remove_repeated_passages(read_documents(spark, source))


def similar_line_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines whose token Jaccard similarity to an earlier line is at least 0.8."""
    return remove_similar_lines(read_documents(spark, source))


def exact_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. Each group keeps its largest id."""
    return exact_dedup.find_exact_duplicate_groups(
        read_documents(spark, source),
        content=lower_ascii(col("text")),
        keep="largest",
        carry={"text_sha256": sha2("content", 256)},
    ).drop("doc")


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    groups = simhash.find_near_duplicate_groups(read_documents(spark, source))
    return groups.drop("doc").withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training to measure accuracy."""
    docs = read_documents(spark, source)
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out a seventh."""
    return score_documents(read_documents(spark, source), train=~in_fold(2, 7)).select(
        "doc_id",
        (~col("trained_on")).alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "n_bytes",
            "bits_per_byte",
        ),
    )


def personal_data_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report the location of PII in each document without exposing its values.

    The counts and `base_sha256` cover only pattern matches, so they stay comparable when the tagger
    is retrained. `spans` lists all detections as kind:start:end.
    """
    docs = read_documents(spark, source)
    detections = pii.detect_pii(docs, pii.fit_tagger(generate_synthetic_examples(docs)))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_pattern_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detections.select(
        "doc_id",
        *(count_pattern_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mixture(
    spark: SparkSession,
    source: str,
    weights: mixing.SourceWeights | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample the documents into a shuffled corpus of the same size.

    By default, each source is weighted by the square root of its size.
    """
    docs = read_documents(spark, source)
    resampled = mixing.resample_documents(
        docs, mixing.compute_sampling_rates(docs, weights), seed=seed
    )
    return resampled.select("document.*", "copy", "shuffle_key")


def sequence_layout(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    return build_sequence_layout(read_documents(spark, source), tokenizer)


def build_sequence_layout(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Compute `sequence_layout` for `docs`, replacing token ids with a checksum to avoid shuffling them."""
    pieces = tokens.tokenize_into_pieces(
        docs, tokenizer or tokens.default_tokenizer_path()
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
