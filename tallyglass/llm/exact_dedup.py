"""Exact deduplication: group by a 128-bit digest, then compare bytes within each group.

Only texts with a duplicate digest are compared, and map-side aggregation combines identical texts
before the shuffle. Joins back to the input rows are salted to handle skew from very large groups.
"""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5, unhex

from tallyglass.llm.documents import document_key, filter_kept_documents
from tallyglass.operators.skew import salted_join
from tallyglass.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]

_KEEP_ID_AGGREGATES = {"smallest": F.min, "largest": F.max}


def find_exact_duplicate_groups(
    docs: DataFrame,
    *,
    content: Column | None = None,
    keep: KeepStrategy = "smallest",
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return `doc`, `doc_id`, the group's `keep_id`, `group_size` and `kept` for each row.

    Rows are duplicates if their `content` (`text` by default) is byte-identical, treating null as
    empty. `carry` adds extra output columns, which may be derived from `content`.

    Repeated rows all count toward the group size, and are all marked `kept` if their id is kept. A
    null id is kept only if its group has no non-null id.
    """
    content = coalesce(col("text") if content is None else content, lit(""))
    content_df = docs.select(
        document_key(), content.cast("binary").alias("content")
    ).withColumns({"digest": unhex(md5("content")), **(carry or {})})
    digests_df = materialize(content_df.drop("content"))

    def join_by_digest(left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        return salted_join(
            left_df, right_df, ["digest"], how, spread_by="doc", spread_like=digests_df
        )

    groups_df = materialize(
        join_by_digest(
            content_df, materialize(_find_duplicate_digests(digests_df)), "semi"
        )
        .groupBy("digest", "content")
        .agg(
            _KEEP_ID_AGGREGATES[keep]("doc.doc_id").alias("keep_id"),
            count("*").alias("group_size"),
        )
    )
    collisions_df = _find_duplicate_digests(groups_df)
    members_df = join_by_digest(digests_df, groups_df.drop("content"), "left")
    if not collisions_df.isEmpty():
        colliding_docs_df = content_df.join(
            collisions_df, "digest", "semi"
        ).withColumnRenamed("content", "own")
        content_matches_df = join_by_digest(
            colliding_docs_df, groups_df, "inner"
        ).filter(col("own") == col("content"))
        members_df = members_df.join(collisions_df, "digest", "anti").union(
            content_matches_df.select(members_df.columns)
        )

    keep_id = coalesce("keep_id", "doc.doc_id")
    return members_df.select(
        "doc",
        "doc.doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc.doc_id")).alias("kept"),
        *(carry or {}),
    )


def drop_exact_duplicates(
    docs: DataFrame, *, content: Column | None = None, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Keep exactly one row per `find_exact_duplicate_groups` group, with all columns unchanged."""
    return filter_kept_documents(
        docs, find_exact_duplicate_groups(docs, content=content, keep=keep)
    )


def _find_duplicate_digests(df: DataFrame) -> DataFrame:
    return df.groupBy("digest").count().filter(col("count") > 1).select("digest")
