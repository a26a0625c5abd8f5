"""Mix data sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each of its documents is
replicated a Poisson-distributed number of times with that rate as the mean. The random draw comes
from a hash of the document, so sources never need to be collected, ranked or enumerated, and task
retries are deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    exp,
    length,
    lit,
    ln,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyglass.functions.constants import create_literal_df
from tallyglass.llm.documents import hash_to_unit_interval
from tallyglass.operators.skew import salted_join
from tallyglass.scratch import materialize

SourceWeights = Mapping[str | None, float]


def compute_sampling_rates(
    docs: DataFrame,
    weights: SourceWeights | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the `size`, normalised target `weight` and sampling `rate` of each `source`.

    Sizes are character counts unless `size` gives another per-document measure. The expected size
    of the mixture is `epochs` times that of the corpus. If `weights` is omitted, each source is
    weighted by its size raised to `exponent`: 1 preserves the proportions and 0 makes them uniform.
    Otherwise, sources missing from `weights` get weight 0. Null is treated as a regular source. A
    source of size 0 gets rate 0, and its weight is redistributed among the others.
    """
    if min([epochs, *(weights or {}).values()]) < 0:
        raise ValueError("weights and epochs must not be negative")
    source_size = coalesce(F.sum(length("text") if size is None else size), lit(0))
    sources = docs.groupBy("source").agg(source_size.alias("size"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", exponent))
    else:
        records = [{"name": name, "weight": weight} for name, weight in weights.items()]
        weights_df = create_literal_df(
            docs.sparkSession, records, "name string, weight double"
        )
        sources = sources.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        )
    weight = coalesce(when(col("size") > 0, col("weight")), lit(0.0))
    sources = materialize(sources.select("source", "size", weight.alias("weight")))

    corpus_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    normalized_weight = col("weight") / (total_weight or 1.0)
    rate = coalesce(
        try_divide(normalized_weight * epochs * (corpus_size or 0), "size"), lit(0.0)
    )
    return sources.select(
        "source", "size", normalized_weight.alias("weight"), rate.alias("rate")
    )


def resample_documents(
    docs: DataFrame, rates: DataFrame, *, seed: int = 0
) -> DataFrame:
    """Return one row per sampled copy, with a `document` struct and a zero-based `copy` index.

    The struct contains all input columns. Rows are sorted within and across partitions by
    `shuffle_key`, which is uniform in [0, 1). Documents whose source has no rate are dropped, and
    duplicate rows get the same random draw.
    """
    join_key = struct("source").alias("origin")
    keyed_docs = docs.select(
        join_key,
        xxhash64(lit(seed), "doc_id", "text").alias("ticket"),
        struct("*").alias("document"),
    )
    with_copy_counts = salted_join(
        keyed_docs, rates.select(join_key, "rate"), ["origin"], spread_by="ticket"
    ).withColumn(
        "copies", poisson_quantile(col("rate"), hash_to_unit_interval("ticket"))
    )
    copies = with_copy_counts.select(
        "document", posexplode(array_repeat("ticket", "copies")).alias("copy", "ticket")
    ).select(
        "document", "copy", hash_to_unit_interval("ticket", "copy").alias("shuffle_key")
    )

    # The keys are uniform, so range-partition directly and skip the sampling pass of a global sort.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = (col("shuffle_key") * num_partitions).cast("int")
    return copies.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`.

    Terms are computed in log space to avoid underflow for large means. The sum is truncated ten
    standard deviations above the mean, where the remaining tail is below double precision.
    """

    def make_state(log_term: Column, remaining: Column, count: Column) -> Column:
        return struct(
            log_term.alias("log_term"), remaining.alias("left"), count.alias("count")
        )

    def accumulate_term(acc: Column, k: Column) -> Column:
        remaining = acc["left"] - exp(acc["log_term"])
        count = acc["count"] + (remaining >= 0).cast("int")
        return make_state(acc["log_term"] + ln(mean / k), remaining, count)

    term_indices = sequence(lit(1), ceil(mean + 10 * sqrt(mean) + 10).cast("int"))
    final_state = aggregate(
        term_indices, make_state(-mean, probability, lit(0)), accumulate_term
    )
    return when(mean > 0, final_state["count"]).otherwise(0)
