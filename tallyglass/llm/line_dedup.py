"""Near-duplicate line removal using an exact set-similarity join.

Each line is split on ASCII whitespace and represented as a set of 64-bit token hashes. When all
sets are ordered rarest token first, any two similar sets share a token in their short prefixes.
Lines are therefore compared only if they share a prefix token and pass the length, positional and
bitmap filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008; Sandes
et al., "Bitmap Filter", 2017). None of these filters produces false negatives.

In the smaller of two similar sets, the shared token falls within an even shorter *leading* prefix.
The joins use an extra key, `lane`, so that two postings outside the leading prefix are never
paired. Otherwise, lines generated from one template that overlap but fall below the threshold
would all be compared pairwise.

One match is enough to remove a line, so large groups of similar lines are never expanded to pairs:

1. Identical lines are deduplicated to their first occurrence. A semi join on their prefixes finds
   the candidate lines (`suspects`), which pass the filters with another line. Later steps use only
   those lines, and only the postings that passed (`hits`).
2. Each token's candidate lines are ordered by hash. Counting the adjacent pairs that pass the
   filters identifies the *hot* tokens, for which a line has many candidates.
3. Each line with a hot token is verified against one earlier line in its group (`crowd`). Lines
   that are still unmatched go through a semi join on their full token sets, which stops at a
   line's first match and emits no rows for non-matching pairs.
4. For the other tokens, the remaining lines are verified against their few earlier candidates. Very
   frequent tokens take multiple passes over increasing samples of the earlier lines, with the last
   pass covering all of them.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    contains,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    isnotnull,
    lag,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from tallyglass.functions.constants import typed_literal, empty_df_like
from tallyglass.functions.numbers import null_to_zero
from tallyglass.llm.documents import document_key, hash_to_unit_interval, sanitized_text
from tallyglass.operators.skew import salted_join, salt_bucket_count
from tallyglass.scratch import materialize
from tallyglass.session import configured

# Number of hash bits used to bucket tokens, which fixes the size of the frequency table.
RARITY_BITS = 18
# Fraction of documents sampled to detect skewed keys. Affects load balancing only, not results.
SCOUTED_SHARE = 0.01
# If a token's posting list exceeds both this length and this fraction of all lines, candidate
# generation passes its lines to verification without comparing them. Does not affect results.
SEARCHED_POSTINGS = 1024
SEARCHED_SHARE = 0.001
# Maximum number of lines per token to compare against in the first verification pass.
FIRST_PARTNERS = 2048
# Approximate candidates per line at which a token is considered hot. Does not affect results.
CROWDED_FROM = 16

_GROWTH_BY_PASS = 32
_OTHER_GAPS = "\t\x0b\x0c\r"
_BITS = [*(2**position for position in range(63)), -(2**63)]
# The low seven bits of a token's hash select which bit it flips in a two-word bitmap.
_BITMAP = {"low_bits": _BITS + [0] * 64, "high_bits": [0] * 64 + _BITS}
# Let a join on token and lane reuse the existing partitioning by token.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Reduce disk usage while the shuffle files for both lines and postings exist.
_SMALL_FILES = {"spark.sql.parquet.compression.codec": "zstd"}
# Size the aggregation's fast first-level hash map to hold every bucket.
_ROOM_FOR_BUCKETS = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(RARITY_BITS)
}
# Spark rejects all subqueries in higher-order functions, though only correlated ones are unsafe.
_LOOK_UP_IN_ARRAYS = {
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true"
}


@dataclass(frozen=True)
class _JaccardThreshold:
    """Filters and bounds for a threshold of `above / below`, using integers so ties are exact."""

    above: int
    below: int

    def is_met(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with this `overlap` and combined size meet the threshold."""
        overlap = overlap.cast("bigint")
        total_size = total_size.cast("bigint")
        return overlap * (self.above + self.below) >= total_size * self.above

    def holds_for(self, left: str, right: str) -> Column:
        """Check whether the sets in two columns meet the threshold."""
        return self.is_met(
            F.size(array_intersect(left, right)), F.size(left) + F.size(right)
        )

    def prefix_length(self, size: Column) -> Column:
        """Return one plus the maximum number of a set's tokens that a similar set can lack."""
        return (
            floor(size.cast("bigint") * (self.below - self.above) / self.below).cast(
                "int"
            )
            + 1
        )

    def leeway(self, size: Column) -> Column:
        """Return the maximum size of the symmetric difference between a set and any similar set."""
        max_diff = try_divide(
            size.cast("bigint") * (self.below - self.above), lit(self.above)
        )
        return coalesce(floor(max_diff), lit(2**32))

    def leads(self, remaining: Column, size: Column) -> Column:
        """Check whether a posting has enough remaining tokens to match an equal or larger set."""
        return self.is_met(remaining, size * 2)

    def may_be_met(self) -> Column:
        """Apply the bitmap, positional and length filters to the `one` and `other` postings."""
        total_size = sum(_pair_columns("size"))
        return (
            self.is_met(
                shiftright(total_size - _bitmap_hamming_distance(), 1), total_size
            )
            & self.is_met(least(*_pair_columns("remaining")), total_size)
            & self.is_met(least(*_pair_columns("size")), total_size)
        )


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_removed` and `removed_lines` for each row.

    A line is removed if its Jaccard similarity to any earlier line, removed or not, is at least
    `threshold`. Lines are split on line feeds, numbered from 0, and ordered by document id (nulls
    first), then line number. Lines without tokens are kept. Rows with the same id and text count as
    one document and are not deduplicated against each other.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    jaccard = _JaccardThreshold(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    texts = docs.select(document_key(), sanitized_text())
    bucket_freqs = _compute_bucket_frequencies(docs)
    sampled_docs = docs.sample(SCOUTED_SHARE, seed=0).select(
        document_key(), sanitized_text()
    )
    sampled_lines = materialize(
        _build_token_sets(_lines(sampled_docs), bucket_freqs, jaccard).drop("set")
    )

    # Keep both uses of `lines` in one query so that they reuse the same shuffle.
    lines = _flag_duplicate_lines(_lines(texts), sampled_lines)
    hits = _suspected(lines.filter("is_first"), sampled_lines, bucket_freqs, jaccard)
    flagged = (
        lines.join(hits.hint("merge"), "line_hash", "left")
        .filter(col("is_copy") | (col("is_first") & isnotnull("hits")))
        .select(
            "place", "is_copy", "hits", when(col("is_first"), col("line")).alias("line")
        )
    )
    with configured(docs.sparkSession, _JOIN_IN_PLACE | _SMALL_FILES):
        flagged = materialize(flagged)
    candidate_lines = materialize(
        _build_token_sets(flagged.filter(~col("is_copy")), bucket_freqs, jaccard)
    )

    removed = (
        flagged.filter("is_copy")
        .select("place")
        .union(_with_earlier_match(candidate_lines, jaccard))
        .select("place.*")
        .repartition("doc")
        .groupBy("doc")
        .agg(sort_array(collect_set("number")).alias("gone"))
    )
    return _drop_flagged_lines(texts.join(removed, "doc", "left"))


def _split_tokens(line: Column) -> Column:
    """Split on ASCII whitespace, keeping empty tokens. A regex split would be twice as slow."""
    # Searching binary is faster than searching strings.
    line_bytes = line.cast("binary")
    has_other_whitespace = reduce(
        or_, (contains(line_bytes, lit(char.encode())) for char in _OTHER_GAPS)
    )
    normalized = translate(line, _OTHER_GAPS, " " * len(_OTHER_GAPS))
    return split(when(has_other_whitespace, normalized).otherwise(line), " ")


def _lines(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per non-blank `line`, with its position (`place`) and hash."""
    return (
        texts.select("doc", posexplode(split("text", "\n")).alias("number", "line"))
        .filter((col("line") >= "!") | col("line").rlike(r"\S"))
        .select(struct("doc", "number").alias("place"), "line")
        .withColumn("line_hash", xxhash64("line"))
    )


def _flag_duplicate_lines(lines: DataFrame, scouted: DataFrame) -> DataFrame:
    """Flag first occurrences (`is_first`) and exact duplicates of an earlier position (`is_copy`).

    Lines from duplicate input rows may have neither flag. Lines that are frequent in the `scouted`
    sample are salted into buckets, each with its own `line_hash`. The first lines of those buckets
    are later matched with each other by the similarity join.
    """
    salt = null_to_zero(
        pmod(F.hash("place"), salt_bucket_count(scouted, ["line_hash"]))
    )
    window = Window.partitionBy("line_hash", "line").orderBy("place")
    flags = {
        "is_first": row_number().over(window) == 1,
        "is_copy": F.rank().over(window) > 1,
    }
    return (
        lines.withColumn("line_hash", xxhash64("line_hash", salt))
        .repartition("line_hash")
        .withColumns(flags)
    )


def _anti_join_on_position(left: DataFrame, right: DataFrame) -> DataFrame:
    """Anti join on `place`, with its hash as the first key since that sorts faster than a struct."""
    left, right = (
        df.withColumn("place_hash", xxhash64("place")) for df in (left, right)
    )
    return left.join(right, ["place_hash", "place"], "anti").drop("place_hash")


def _token_bucket(token: Column) -> Column:
    return shiftrightunsigned(token, 64 - RARITY_BITS)


def _compute_bucket_frequencies(docs: DataFrame) -> Column:
    """Return an array of log-scaled corpus token counts, indexed by hash bucket."""
    single_line_docs = docs.select(replace("text", lit("\n"), lit(" ")).alias("line"))
    tokens = single_line_docs.select(explode(_split_tokens(col("line"))).alias("token"))
    counts = tokens.groupBy(_token_bucket(xxhash64("token")).alias("bucket")).count()
    buckets = docs.sparkSession.range(2**RARITY_BITS).toDF("bucket")
    entry = col("bucket") * 128 + null_to_zero(floor(2 * log2("count")))
    log_counts = transform(sort_array(collect_list(entry)), lambda packed: packed % 128)
    table = buckets.join(counts, "bucket", "left").agg(
        log_counts.cast("array<byte>").alias("levels")
    )
    # Use a scalar subquery, as a literal would be inlined in every plan the session keeps in memory.
    with configured(docs.sparkSession, _ROOM_FOR_BUCKETS):
        return materialize(table).scalar()


def _build_token_sets(
    lines: DataFrame, rarities: Column, jaccard: _JaccardThreshold
) -> DataFrame:
    """Replace each `line` with its token `set` and that set's `size`, `prefix` and bitmap."""

    def frequency_rank(token: Column) -> Column:
        log_count = rarities[_token_bucket(token)].cast("bigint")
        # Use only half of the hash to keep postings small. Rank collisions only add candidates.
        rank = shiftleft(log_count, 56).bitwiseOR(token.bitwiseAND(2**56 - 2**24))
        # Spark sorts an array several times faster if its elements are non-nullable.
        return null_to_zero(rank)

    def bitmap_word(name: str) -> Column:
        masks = typed_literal(_BITMAP[name], "array<bigint>")
        return aggregate(
            "set",
            expr("0L"),
            lambda acc, token: acc.bitwiseXOR(masks[token.bitwiseAND(127)]),
        )

    hashes = transform(_split_tokens(col("line")), lambda token: xxhash64(token))
    token_set = array_remove(array_distinct(hashes), xxhash64(lit("")))
    rarest_first = sort_array(transform("set", frequency_rank))
    prefix = F.slice(rarest_first, 1, jaccard.prefix_length(F.size("set")))
    filter_cols = {
        "size": F.size("set"),
        **{name: bitmap_word(name) for name in _BITMAP},
    }
    # Make these non-nullable, or a join on them would recompute them just for the null check.
    filter_cols = {name: null_to_zero(column) for name, column in filter_cols.items()}
    sets = lines.withColumn("set", token_set).drop("line")
    with configured(lines.sparkSession, _LOOK_UP_IN_ARRAYS):
        return sets.withColumns({"prefix": prefix, **filter_cols})


def _build_prefix_postings(sets: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per prefix `token`. `remaining` counts that token and all tokens after it."""
    remaining = (col("size") - col("position")).alias("remaining")
    exploded = sets.select("*", posexplode_outer("prefix").alias("position", "token"))
    return exploded.select("token", *extra_cols, *_BITMAP, "size", remaining)


def _hit_bit() -> Column:
    """Return a posting's bit in its line's `hits` mask. Postings sharing a bit are kept together."""
    return call_function("shiftleft", expr("1L"), col("remaining") % 64)


def _get_candidate_postings(suspects: DataFrame) -> DataFrame:
    """Return the postings flagged in `hits`, each with its preceding token as `token_before`."""
    return (
        _build_prefix_postings(suspects, "place", "hits", "prefix")
        .filter(col("hits").bitwiseAND(_hit_bit()) != 0)
        .withColumn("token_before", get("prefix", col("size") - col("remaining") - 1))
        .drop("hits", "prefix")
    )


def _get_postings_for_side(side: str, suspects: DataFrame) -> DataFrame:
    """Return candidate postings as `token` plus a struct of the other columns, aliased to `side`."""
    postings = _get_candidate_postings(suspects)
    return postings.select("token", struct(*postings.drop("token").columns).alias(side))


def _assign_index_lane(postings: DataFrame, is_leading: Column) -> DataFrame:
    """Add the `lane` each posting is indexed in: 0 within the leading prefix, otherwise 1."""
    return postings.withColumn("lane", when(is_leading, 0).otherwise(1))


def _explode_probe_lanes(postings: DataFrame, is_leading: Column) -> DataFrame:
    """Return one row per `lane` a posting probes: both within the leading prefix, otherwise 0."""
    lanes = when(is_leading, lit([0, 1])).otherwise(lit([0]))
    return postings.withColumn("lane", explode_outer(lanes))


def _pair_columns(name: str) -> tuple[Column, Column]:
    return col(f"one.{name}"), col(f"other.{name}")


def _bitmap_hamming_distance() -> Column:
    """Return the bitmaps' Hamming distance, a lower bound on the sets' symmetric difference."""
    return sum(
        bit_count(left.bitwiseXOR(right)) for left, right in map(_pair_columns, _BITMAP)
    )


def _suspected(
    lines: DataFrame, scouted: DataFrame, rarities: Column, jaccard: _JaccardThreshold
) -> DataFrame:
    """Return the `line_hash` of each line that may have a match.

    `hits` is a bitmask of the line's postings that have a candidate or whose token is too frequent
    to search here.
    """
    is_skewed = salt_bucket_count(_build_prefix_postings(scouted), ["token"]) > 1
    # Postings of skewed tokens are spread across all tasks and count as hits without a search.
    # The sign bit identifies them, since prefix tokens are never negative.
    salted_token = col("line_hash").bitwiseOR(_BITS[-1])
    is_leading = jaccard.leads(col("remaining"), col("size")) | (col("token") < 0)
    # Presorting on one numeric key is fast, and makes the join's sort by token and lane cheap.
    sort_key = col("token").bitwiseAND(-2) + (~is_leading).cast("int")
    postings = (
        _build_prefix_postings(_build_token_sets(lines, rarities, jaccard), "line_hash")
        .withColumn(
            "token", null_to_zero(when(is_skewed, salted_token).otherwise(col("token")))
        )
        .withColumn("remaining", null_to_zero("remaining"))
        .repartition("token")
        .sortWithinPartitions(sort_key)
        .withColumn("row", monotonically_increasing_id())
    )
    # Defer long posting lists to verification, which can distribute them across tasks.
    scan_limit = max(
        SEARCHED_POSTINGS, int(scouted.count() / SCOUTED_SHARE * SEARCHED_SHARE)
    )
    is_within_distance = _bitmap_hamming_distance() <= col("one.leeway")
    is_different_line = col("one.line_hash") != col("other.line_hash")
    join_condition = [
        *(left == right for left, right in map(_pair_columns, ("token", "lane"))),
        (is_within_distance & jaccard.may_be_met() & is_different_line)
        | ~col("other.row").between(col("one.first_row"), col("one.last_row"))
        | (col("one.token") < 0),
    ]
    bounds = {
        "leeway": jaccard.leeway(col("size")),
        "first_row": col("row") - scan_limit,
        "last_row": col("row") + scan_limit,
    }
    probes = _explode_probe_lanes(postings.withColumns(bounds), is_leading).alias("one")
    hits = probes.join(
        _assign_index_lane(postings, is_leading).alias("other").hint("merge"),
        join_condition,
        "semi",
    )
    return hits.groupBy("line_hash").agg(bit_or(_hit_bit()).alias("hits"))


def _with_earlier_match(suspects: DataFrame, jaccard: _JaccardThreshold) -> DataFrame:
    """Return the `place` of each candidate line that is similar to an earlier one."""
    is_candidate = (col("other.place") < col("one.place")) & jaccard.may_be_met()
    sets = suspects.select("place", "set")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs.toDF("place", "earlier"))
        joined = salted_join(
            pairs, sets.toDF("earlier", "its_set"), ["earlier"], spread_by="place"
        )
        joined = salted_join(
            joined, sets, ["place"], spread_by="earlier", spread_like=pairs
        )
        similar = joined.filter(jaccard.holds_for("set", "its_set"))
        return materialize(similar.select("place").distinct())

    postings = _get_postings_for_side("one", suspects)
    hot_tokens = _find_hot_tokens(postings, jaccard)
    if hot_tokens.isEmpty():
        matched = empty_df_like(suspects.select("place"))
    else:
        matched = _find_matches_in_hot_groups(
            _assign_hot_token_groups(suspects, hot_tokens), jaccard
        )

    # A pair is only needed at its first shared token, where the preceding tokens must differ.
    same_previous_token = (
        col("one.token_before") == col("other.token_before")
    ).eqNullSafe(True)
    is_probe_leading, is_index_leading = map(
        jaccard.leads, _pair_columns("remaining"), _pair_columns("size")
    )
    counts = postings.groupBy("token").count().join(hot_tokens, "token", "anti")
    (max_postings,) = counts.agg(F.max("count")).first()
    for fraction in _increasing_sample_fractions(max_postings or 0):
        index_postings = _get_postings_for_side(
            "other", suspects.filter(hash_to_unit_interval("place") < fraction)
        )
        unmatched = _get_postings_for_side(
            "one", _anti_join_on_position(suspects, matched)
        )
        unmatched = salted_join(
            unmatched,
            hot_tokens,
            ["token"],
            "anti",
            spread_by="one",
            spread_like=postings,
        )
        pairs = salted_join(
            _assign_index_lane(index_postings, is_index_leading),
            _explode_probe_lanes(unmatched, is_probe_leading),
            ["token", "lane"],
            spread_by="other",
        )
        candidates = pairs.filter(is_candidate & ~same_previous_token).select(
            *_pair_columns("place")
        )
        matched = matched.union(verify_pairs(candidates.distinct()))
    return matched


def _find_hot_tokens(postings: DataFrame, jaccard: _JaccardThreshold) -> DataFrame:
    """Return each `token` that generates many candidates per line."""
    salt = pmod(F.hash("one.place"), salt_bucket_count(postings, ["token"]))
    filter_fields = struct(*(f"one.{name}" for name in ("size", "remaining", *_BITMAP)))
    window = Window.partitionBy("token", "salt").orderBy("lot")
    # The number of adjacent pairs that pass the filters estimates a token's candidates per line.
    candidate_counts = (
        postings.withColumns({"salt": salt, "lot": xxhash64("token", "one.place")})
        .withColumn("one", filter_fields)
        .withColumn("other", lag("one").over(window))
        .filter(jaccard.may_be_met())
        .groupBy("token")
        .count()
    )
    return materialize(
        candidate_counts.filter(col("count") >= CROWDED_FROM).select("token")
    )


def _assign_hot_token_groups(suspects: DataFrame, hot_tokens: DataFrame) -> DataFrame:
    """Return each line that has a hot token, with its token set, once per group (`crowd`).

    Each token maps to one group, so lines that share it are compared there. Co-occurring tokens
    usually map to the same group, which avoids replicating a set for every token in its prefix.
    """
    postings = _get_candidate_postings(suspects).select("token", "place", "remaining")
    postings = materialize(
        salted_join(postings, hot_tokens, ["token"], "semi", spread_by="place")
    )
    token_groups = (
        postings.withColumn("least", F.min("token").over(Window.partitionBy("place")))
        .groupBy("token")
        .agg(F.min("least").alias("crowd"))
    )
    return materialize(
        salted_join(postings, token_groups, ["token"], spread_by="place")
        .groupBy("place", "crowd")
        .agg(F.max("remaining").alias("remaining"))
        .join(suspects.select("place", "set", "size", *_BITMAP), "place")
    )


def _find_matches_in_hot_groups(
    members: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Return the `place` of each group member that is similar to an earlier one.

    The self-join of a large group is partitioned into a square grid of tiles. Each line probes one
    row and is indexed in one column, so any two lines are compared in one tile.
    """
    num_buckets = salt_bucket_count(members, ["crowd"])
    window = Window.partitionBy("crowd", pmod(F.hash("place"), num_buckets)).orderBy(
        "place"
    )
    adjacent_matches = materialize(
        members.withColumn("set_before", lag("set").over(window))
        .filter(isnotnull("set_before") & jaccard.holds_for("set", "set_before"))
        .select("place")
    )

    # Each set is replicated `width` times, so use one tile per four salt buckets (about one task).
    width = ceil(sqrt(num_buckets / 4)).cast("int")
    grid_index = pmod(F.hash("place"), width)
    all_indices = explode(sequence(lit(0), width - 1))
    is_leading = jaccard.leads(col("remaining"), col("size"))
    unmatched = _explode_probe_lanes(
        _anti_join_on_position(members, adjacent_matches), is_leading
    )
    probes = unmatched.select("*", grid_index.alias("row"), all_indices.alias("column"))
    indexed = _assign_index_lane(members, is_leading).select(
        "*", all_indices.alias("row"), grid_index.alias("column")
    )
    join_condition = [
        *(
            left == right
            for left, right in map(_pair_columns, ("crowd", "lane", "row", "column"))
        ),
        col("other.place") < col("one.place"),
        jaccard.may_be_met(),
        jaccard.holds_for("one.set", "other.set"),
    ]
    matched = probes.alias("one").join(
        indexed.alias("other").hint("merge"), join_condition, "semi"
    )
    return adjacent_matches.union(materialize(matched.select("place").distinct()))


def _increasing_sample_fractions(max_postings: int) -> list[float]:
    fractions = [1.0]
    while max_postings * fractions[0] > FIRST_PARTNERS:
        fractions.insert(0, fractions[0] / _GROWTH_BY_PASS)
    return fractions


def _drop_flagged_lines(texts: DataFrame) -> DataFrame:
    retained_indices = array_except(sequence(lit(0), array_size("lines") - 1), "gone")
    retained_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    removed_indices = coalesce("gone", array())
    return texts.withColumn(
        "lines", when(isnotnull("gone"), split("text", "\n"))
    ).select(
        "doc.doc_id",
        coalesce(retained_text, "text").alias("text"),
        F.size(removed_indices).cast("bigint").alias("n_removed"),
        removed_indices.alias("removed_lines"),
    )
