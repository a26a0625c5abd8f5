"""Byte-level context-tree weighting (CTW), implemented as aggregations and joins on byte n-grams.

Each byte is decomposed into eight binary decisions. Each decision, identified by the preceding bits
of that byte, has its own context tree over the preceding bytes. A node predicts the bit from its
counts using the Krichevsky-Trofimov (KT) estimator. Its weighted probability is the average of its
own KT probability and the product of its children's weighted probabilities, which yields a mixture
over all prunings of the tree (Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method:
Basic Properties", 1995).

The tree is built one level at a time. A node has at most 256 children, so there are no hot keys,
and the model is never collected onto a single machine.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    exp,
    explode,
    expr,
    greatest,
    lit,
    ln,
    log1p,
    log2,
    sequence,
    when,
)

from tallyglass.scratch import materialize

MAX_DEPTH = 6


def compute_code_lengths(ngrams_df: DataFrame, depth: int) -> DataFrame:
    """Compute the code length in `bits` of the last byte of each `gram`, given its context.

    A gram is `depth` context bytes plus one target byte, packed as a big-endian integer. Each gram
    must appear once, with its `count` in the training data, which may be 0. Code lengths come from
    the fully trained model, so the 256 byte probabilities in any context sum to 1.
    """
    decisions_df = _explode_bit_decisions(ngrams_df)
    leaves_df = decisions_df.groupBy("node").agg(
        F.sum((1 - col("bit")) * col("count")).alias("zeros"),
        F.sum(col("bit") * col("count")).alias("ones"),
    )
    levels = [
        materialize(
            leaves_df.withColumns(
                {"log_weighted": _log_kt_probability(), "trust": lit(1.0)}
            )
        )
    ]
    for parent_depth in reversed(range(depth)):
        levels.insert(0, materialize(_aggregate_parent_nodes(levels[0], parent_depth)))

    mixture_df = levels[0].select(
        "node", *_update_mixture(lit(0.0), lit(0.0), lit(1.0))
    )
    for parent_depth, level_df in enumerate(levels[1:]):
        mixture_df = (
            level_df.withColumn("parent", _ancestor_node(parent_depth))
            .join(mixture_df.withColumnRenamed("node", "parent"), "parent")
            .select("node", *_update_mixture(col("zero"), col("one"), col("undecided")))
        )
    bit_prob = when(col("bit") == 1, col("one")).otherwise(col("zero"))
    return (
        decisions_df.join(mixture_df, "node")
        .groupBy("gram")
        .agg(F.sum(-log2(bit_prob)).alias("bits"))
    )


def _explode_bit_decisions(ngrams_df: DataFrame) -> DataFrame:
    """Explode each gram into eight rows, one per bit of its last byte.

    `node` is the context followed by one byte holding a sentinel 1 bit and the preceding bits.
    """
    exploded_df = ngrams_df.withColumn("shift", explode(sequence(lit(0), lit(7))))
    return exploded_df.select(
        "gram",
        "count",
        expr("(gram & -256) | shiftright((gram & 255) | 256, shift + 1)").alias("node"),
        bit_get("gram", "shift").cast("int").alias("bit"),
    )


def _ancestor_node(depth: int) -> Column:
    return col("node").bitwiseAND(256 ** (depth + 1) - 1)


def _aggregate_parent_nodes(children_df: DataFrame, depth: int) -> DataFrame:
    """Roll nodes up one level. `trust` is the posterior probability that a node is a leaf."""
    totals_df = children_df.groupBy(_ancestor_node(depth).alias("node")).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("log_split"),
    )
    log_kt = col("log_own")
    log_split = col("log_split")
    log_sum_exp = greatest(log_kt, log_split) + log1p(exp(-F.abs(log_kt - log_split)))
    return totals_df.withColumn("log_own", _log_kt_probability()).select(
        "node",
        "zeros",
        "ones",
        (log_sum_exp - math.log(2)).alias("log_weighted"),
        (1 / (1 + exp(log_split - log_kt))).alias("trust"),
    )


def _update_mixture(
    prob_zero: Column, prob_one: Column, remaining_weight: Column
) -> list[Column]:
    """Add a node's KT estimate to P(0) and P(1), scaled by its share of the remaining weight."""
    weight = remaining_weight * col("trust") / (col("zeros") + col("ones") + 1)
    return [
        (prob_zero + weight * (col("zeros") + 0.5)).alias("zero"),
        (prob_one + weight * (col("ones") + 0.5)).alias("one"),
        (remaining_weight * (1 - col("trust"))).alias("undecided"),
    ]


def _log_kt_probability() -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability of a node's counts."""
    zeros, ones = col("zeros"), col("ones")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at x + 7, accurate to nine decimal places."""
    z = x + 7
    series = 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
    rising_factorial = math.prod(x + i for i in range(7))
    return (
        (z - 0.5) * ln(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - ln(rising_factorial)
    )
