"""Five-stage pipeline that turns raw documents into a training sequence layout.

Each stage takes a Spark session, the previous stage's output and the source directory. All stages
except the last preserve the input columns, whatever they are. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyglass.llm import exact_dedup, jobs, language, mixing, simhash
from tallyglass.llm.documents import lower_ascii, read_documents
from tallyglass.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not resemble any labeled language.

    Unlabeled rows can be kept, but if the input has no labels at all, every row is dropped.
    """
    return language.drop_unidentified_languages(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(
        docs, content=lower_ascii(col("text")), keep="largest"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 3) and keep the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs, width=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, weighted by sqrt(size). Copies keep their id."""
    return mixing.resample_documents(docs, mixing.compute_sampling_rates(docs)).select(
        "document.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, treating each copy as a separate row."""
    return jobs.build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
