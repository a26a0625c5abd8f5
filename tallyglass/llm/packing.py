"""Pack document pieces into training sequences.

Pieces of equal length are interchangeable, so a single packing plan is computed for the whole
corpus from its length histogram. Spark then assigns row numbers within each length, and the row
number maps each piece to its slot in the plan.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tallyglass.llm.packing_plan import DEFAULT_NUM_GROUPS, Bins, plan_bins
from tallyglass.operators.sorting import asc
from tallyglass.operators.windows import with_window_measures, row_number
from tallyglass.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "first_turn",
    "seats",
    "each",
    "first_sequence",
    "first_offset",
)


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 2048, groups: int = DEFAULT_NUM_GROUPS
) -> DataFrame:
    """Assign each piece a `sequence_id` (consecutive from 0) and an `offset` in that sequence.

    `pieces` must have a `length` column with values from 1 to `capacity`. Other columns are passed
    through, except that existing `sequence_id` and `offset` columns are replaced. The pieces of a
    sequence are contiguous from offset 0. Duplicate pieces each get their own slot.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Only identical pieces tie on this hash, so slot assignment is stable across task retries.
    row_hash = xxhash64(
        *(col("row")[name] for name, dtype in pieces.dtypes if "map<" not in dtype)
    )
    rows = materialize(
        pieces.select("length", struct("*").alias("row")).withColumn("lot", row_hash)
    )
    histogram = dict(rows.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_bins(histogram, capacity, groups=groups))
    )

    # Order by hash so that pieces adjacent in the corpus do not end up adjacent in a sequence.
    numbered = with_window_measures(
        rows, {"turn": row_number()}, [asc("lot")], per=["length"]
    )
    return (
        numbered.join(broadcast(slots), "length")
        .withColumn("seat", col("turn") - col("first_turn"))
        .filter(col("seat").between(0, col("seats") - 1))
        .select(
            "row.*",
            expr("first_sequence + seat div each").alias("sequence_id"),
            expr("first_offset + seat % each * length").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, `doc_ids` and `lengths` in offset order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _build_slot_table(plan: list[Bins]) -> pa.Table:
    """Build a lookup table with one row per length in each bin configuration.

    The table size is bounded by the capacity, regardless of the number of pieces.
    """
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for bins in plan:
        offset = 0
        for length, items_per_bin in bins.contents:
            values = (
                length,
                assigned_counts[length] + 1,
                bins.count * items_per_bin,
                items_per_bin,
                sequence_id,
                offset,
            )
            rows.append(dict(zip(_SLOT_COLUMNS, values)))
            assigned_counts[length] += bins.count * items_per_bin
            offset += length * items_per_bin
        sequence_id += bins.count
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )
