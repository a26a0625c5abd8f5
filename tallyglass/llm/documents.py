"""Schema and shared helpers for the documents table, including applying keep/drop decisions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    min_by,
    shiftrightunsigned,
    struct,
    to_json,
    translate,
    xxhash64,
)

from tallyglass.scratch import materialize
from tallyglass.sources.exports import export_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the `documents` export from a source directory."""
    return spark.read.schema(SCHEMA).parquet(export_path(source, "documents"))


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Build `doc`, a non-null join key that distinguishes different texts with the same id."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("doc")


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash columns to a uniform pseudo-random value in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether CRC-32(`doc_id` as a string) % `num_folds` equals `fold`. False for null ids."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the rows marked `kept`, given one decision per input row, keyed by `doc`.

    Kept rows with the same id and text are deduplicated to a single row.
    """
    dropped_or_duplicate_df = materialize(
        decisions_df.groupBy("doc")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
    )
    keyed_df = docs.select(document_key(), struct("*").alias("row"))
    kept_df = keyed_df.join(dropped_or_duplicate_df, "doc", "anti")
    duplicate_keys_df = dropped_or_duplicate_df.filter("kept")
    if not duplicate_keys_df.isEmpty():
        representative_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        kept_df = kept_df.union(
            keyed_df.join(duplicate_keys_df, "doc", "semi")
            .groupBy("doc")
            .agg(representative_row)
        )
    return kept_df.select("row.*")
