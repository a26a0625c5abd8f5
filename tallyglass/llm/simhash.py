"""Near-duplicate detection using connected components of SimHash fingerprints within a Hamming radius."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnull, struct

from tallyglass.llm.batches import make_row_udf
from tallyglass.llm.documents import document_key, filter_kept_documents, sanitized_text
from tallyglass.llm.hamming_tiles import TilingConfig, find_spanning_edges
from tallyglass.llm.shingles import iter_shingle_hashes
from tallyglass.operators.graph_joins import label_connected_components
from tallyglass.operators.skew import salted_join
from tallyglass.operators.sorting import asc
from tallyglass.operators.windows import group_min, with_window_measures
from tallyglass.scratch import materialize


def simhash(text: Column, width: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the word shingle hashes."""
    return make_row_udf(partial(_compute_simhash, width=width), pa.int64())(
        text.cast("binary")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    width: int = 3,
    radius: int = 3,
    tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return `doc`, `doc_id`, `fingerprint`, `component_id` and `kept` for each input row.

    Fingerprints share an edge if their Hamming distance is at most `radius`. Each connected component
    is identified by its smallest document id, and that document is flagged as `kept`. Null ids sort
    last. Texts without words have fingerprint 0 and are matched like any other. Fingerprints are
    deduplicated before comparison, so each is compared once however many documents share it.
    """
    fingerprints_df = materialize(
        docs.select(
            document_key(), simhash(sanitized_text(), width).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("doc.doc_id").alias("has_no_id"), "doc")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("senior"))
    )

    edges_df = materialize(
        find_spanning_edges(distinct_df.select("fingerprint"), radius, tiling)
    )
    endpoints = explode(array("source", "target")).alias("fingerprint")
    labels_df = (
        label_connected_components(edges_df, []).select(endpoints, "piece").distinct()
    )
    connected_df = materialize(labels_df.join(distinct_df, "fingerprint"))
    canonical_df = with_window_measures(
        connected_df, {"head": group_min("senior")}, [asc("fingerprint")], per=["piece"]
    )
    components_df = distinct_df.join(
        canonical_df.select("fingerprint", "head"), "fingerprint", "left"
    ).select("fingerprint", coalesce("head", "senior")["doc"].alias("head"))
    return salted_join(
        fingerprints_df, components_df, ["fingerprint"], spread_by="doc"
    ).select(
        "doc",
        "doc.doc_id",
        "fingerprint",
        col("head.doc_id").alias("component_id"),
        (col("doc") == col("head")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per component of `find_near_duplicate_groups`, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicate_groups(docs, width=width, radius=radius)
    )


def _compute_simhash(text: bytes, width: int) -> int:
    bit_votes = np.zeros(64, np.int64)
    for hashes in iter_shingle_hashes(text, width):
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int(np.packbits(bit_votes > 0).view("<i8")[0])
