"""Exact set similarity join on token overlap that avoids all-pairs comparison in large groups.

Sets in small groups are shuffled once and compared directly. Sets in large groups are joined on signatures.

Tokens are assigned to buckets. If two sets share ``t`` tokens and there are ``(t - 1) // (k - 1)``
buckets, some bucket holds ``k`` of the shared tokens (pigeonhole principle). So every combination of
``k`` tokens from one bucket is a signature, and only sets with a common signature are candidates.
Joining on signatures also distributes a large group over thousands of join keys. If the division leaves
a remainder, that many tokens can be dropped from every set. More balanced buckets yield fewer signatures.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from examlake.operators.joins import join_lookup
from examlake.session import get_shuffle_partitions
from examlake.workspace import Measured, checkpoint, checkpoint_with_metrics

# Up to this size, comparing a set with its whole group costs less than shuffling its dozens of signatures.
# Longer signatures are more numerous but collide far less, so they gain a token for each tenfold increase
# in group size. An oversized set would generate too many signatures, so it is joined on individual tokens.
LARGE_GROUP_THRESHOLD = 1000
_OVERSIZED_THRESHOLD = 64
_SHORTEST, _LONGEST = 3, 5
# A signature shared by more sets than this is split across several tasks.
HOT_SIGNATURE_THRESHOLD = 2000
# Must be a power of two.
_MASK_WORDS = 4


def find_overlapping_pairs(
    frame: DataFrame,
    keys: Sequence[str],
    owner_col: str,
    tokens_col: str,
    min_overlap: int,
    large_group: int = LARGE_GROUP_THRESHOLD,
    hot_signature: int = HOT_SIGNATURE_THRESHOLD,
    n_alternatives: int = 1,
) -> DataFrame:
    """Find pairs of distinct owners with equal ``keys`` that share at least ``min_overlap`` tokens.

    ``tokens_col`` is an array of distinct non-negative integers. Returns the keys, ``owner_a`` <
    ``owner_b``, and their ``overlap`` (the maximum, if an owner has several rows). ``n_alternatives`` hints
    that a set has only one token from each block of that many consecutive tokens; it only affects performance.
    """
    if min_overlap < 1:
        raise ValueError("min_overlap must be at least 1.")
    normalized = frame.select(
        *keys, col(owner_col).alias("owner"), sort_array(tokens_col).alias("_tokens")
    )
    members = checkpoint(normalized.where(size("_tokens") >= min_overlap))
    large_groups = checkpoint_with_metrics(
        members.groupBy(*keys).count().where(col("count") > large_group).select(*keys)
    )
    small_df, large_df = (
        join_lookup(members, large_groups, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return _max_overlap_per_pair(
        _compare_all_pairs(small_df, keys, min_overlap), keys
    ).unionByName(
        _compare_by_signature(
            large_df, keys, min_overlap, large_group, hot_signature, n_alternatives
        )
    )


def _compare_all_pairs(
    members: DataFrame, keys: Sequence[str], min_overlap: int
) -> DataFrame:
    """Self-join each group and return the pairs whose ``overlap`` is at least ``min_overlap``.

    Tokens within the bitmask range are counted through the masks; only the rest are shuffled as an array.
    """
    masks = {f"_mask{word}": _mask(word) for word in range(_MASK_WORDS)}
    n_bits = 64 * _MASK_WORDS
    # Deduplicate with a window, because it shares the join's shuffle and sort.
    dedup_window = Window.partitionBy("_group", "owner", *masks, "_others").orderBy(
        "owner"
    )
    encoded = (
        members.withColumn(
            "_others", F.filter("_tokens", lambda token: token >= n_bits)
        )
        .withColumn("_tokens", F.filter("_tokens", lambda token: token < n_bits))
        .withColumns({"_group": struct(*keys), **masks})
        .repartition(get_shuffle_partitions(members.sparkSession), "_group")
        .withColumn("_copy", row_number().over(dedup_window))
        .where("_copy = 1")
    )
    pairs = encoded.alias("a").join(
        encoded.alias("b").hint("merge"),
        expr("a._group = b._group AND a.owner < b.owner"),
    )
    # Intersecting arrays is slow, so it is done only for the few pairs that may qualify.
    mask_overlap = expr(" + ".join(f"bit_count(a.{name} & b.{name})" for name in masks))
    is_candidate = (
        mask_overlap + least(size("a._others"), size("b._others")) >= min_overlap
    )
    overlap = when(
        is_candidate, mask_overlap + size(array_intersect("a._others", "b._others"))
    )
    return (
        pairs.withColumn("overlap", overlap)
        .where(col("overlap") >= min_overlap)
        .selectExpr("a._group.*", "a.owner AS owner_a", "b.owner AS owner_b", "overlap")
    )


def _max_overlap_per_pair(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the maximum ``overlap`` per owner pair. Repartitions first, as one group can produce many pairs."""
    rank_window = Window.partitionBy("owner_a", "owner_b", *keys).orderBy(
        desc("overlap")
    )
    return (
        pairs.repartition(get_shuffle_partitions(pairs.sparkSession), "owner_a", *keys)
        .withColumn("_rank", row_number().over(rank_window))
        .where("_rank = 1")
        .drop("_rank")
    )


def _compare_by_signature(
    members: DataFrame,
    keys: Sequence[str],
    min_overlap: int,
    large_group: int,
    hot_signature: int,
    n_alternatives: int,
) -> DataFrame:
    """Find overlapping pairs by comparing only the members that share a signature."""
    # Deduplicate identical sets so each is searched once, regardless of how many owners it has.
    is_shared = (F.min("owner") < F.max("owner")).alias("_is_shared")
    sets = checkpoint(
        members.groupBy(*keys, "_tokens")
        .agg(is_shared)
        .withColumn("_set", monotonically_increasing_id())
    )
    enriched_sets = _with_set_metadata(sets, keys, min_overlap, large_group)
    self_pairs = sets.where("_is_shared").select("_set", "_set")
    regular_sets = enriched_sets.frame.where(size("_tokens") <= _OVERSIZED_THRESHOLD)
    pairs = _candidate_pairs(
        regular_sets, min_overlap, n_alternatives, hot_signature
    ).union(self_pairs)
    if enriched_sets.metrics["n_oversized"]:
        pairs = pairs.union(_pairs_with_oversized(enriched_sets.frame, min_overlap))
    candidates = checkpoint_with_metrics(pairs)

    candidate_ids = candidates.frame.select(
        explode(array("_set_a", "_set_b")).alias("_set")
    )
    candidate_sets = join_lookup(
        sets, candidates.derive(candidate_ids.distinct()), ["_set"], "left_semi"
    )
    owners = checkpoint_with_metrics(
        join_lookup(members, candidate_sets, [*keys, "_tokens"], "inner").distinct()
    )

    def join_owners(pairs: DataFrame, side: str, *carried: str) -> DataFrame:
        aliased_cols = (
            f"{name} AS {name}_{side}" for name in ("_set", "_tokens", "owner")
        )
        lookup = owners.derive(owners.frame.selectExpr(*carried, *aliased_cols))
        return join_lookup(pairs, lookup, [f"_set_{side}"], "inner")

    # A set with many owners produces many rows, so repartition by owner_a before the second join fans out.
    with_owner_a = join_owners(candidates.frame, "a", *keys)
    return (
        join_owners(
            with_owner_a.repartition(
                get_shuffle_partitions(members.sparkSession), "owner_a"
            ),
            "b",
        )
        .withColumn("overlap", size(array_intersect("_tokens_a", "_tokens_b")))
        .where((col("overlap") >= min_overlap) & (col("owner_a") != col("owner_b")))
        .groupBy(
            *keys,
            least("owner_a", "owner_b").alias("owner_a"),
            greatest("owner_a", "owner_b").alias("owner_b"),
        )
        .agg(F.max("overlap").alias("overlap"))
    )


def _with_set_metadata(
    sets: DataFrame, keys: Sequence[str], min_overlap: int, large_group: int
) -> Measured:
    """Add ``_group``, the signature ``_length`` and bitmasks to each set, dropping groups with only one set."""
    extra_length = greatest(ceil(log10(count("*") / large_group)), lit(0))
    signature_length = least(
        _SHORTEST + extra_length, lit(min(_LONGEST, min_overlap))
    ).cast("int")
    groups = sets.groupBy(*keys).agg(
        F.min("_set").alias("_group"),
        count("*").alias("_n_sets"),
        signature_length.alias("_length"),
    )
    masks = {f"_mask{word}": _mask(word) for word in range(_MASK_WORDS)}
    return checkpoint_with_metrics(
        join_lookup(sets, groups.where("_n_sets > 1"), keys, "inner")
        .drop(*keys, "_is_shared")
        .repartition(get_shuffle_partitions(sets.sparkSession), "_set")
        .withColumns(masks)
        .withColumn("_folded", size("_tokens") - sum(map(bit_count, masks))),
        n_oversized=count_if(size("_tokens") > _OVERSIZED_THRESHOLD),
    )


def _pairs_with_oversized(sets: DataFrame, min_overlap: int) -> DataFrame:
    """Find pairs involving an oversized set by joining on tokens. The rest of its group still uses signatures."""
    tokens = sets.selectExpr(
        "_group", "_set", "size(_tokens) AS _size", "explode(_tokens) AS _token"
    )
    oversized = tokens.where(col("_size") > _OVERSIZED_THRESHOLD).selectExpr(
        "_group", "_token", "_set AS _other"
    )
    shared_tokens = join_lookup(tokens, oversized, ["_group", "_token"], "inner").where(
        "_set <> _other"
    )
    return (
        shared_tokens.groupBy("_set", "_other")
        .count()
        .where(col("count") >= min_overlap)
        .drop("count")
    )


def _candidate_pairs(
    sets: DataFrame, min_overlap: int, n_alternatives: int, hot_signature: int
) -> DataFrame:
    """Return pairs of sets that share a signature and whose bitmask upper bound reaches ``min_overlap``."""
    masks = [f"_mask{word}" for word in range(_MASK_WORDS)]
    signatures = _signatures(
        sets, ["_group", "_set", "_folded", *masks], min_overlap, n_alternatives
    )
    # To avoid skew, split the sets of a hot signature into tiles and give each pair of tiles its own
    # join key. All other signatures have a single tile.
    n_tiles = "coalesce(_n_tiles, 1)"
    tile = f"pmod(xxhash64(_set), {n_tiles})"
    keyed = (
        join_lookup(
            signatures,
            _find_hot_signatures(sets, min_overlap, n_alternatives, hot_signature),
            ["_signature"],
        )
        .selectExpr(
            "*", f"{tile} AS _tile", f"explode(sequence(0L, {n_tiles} - 1)) AS _other"
        )
        .selectExpr(
            "xxhash64(_signature, least(_tile, _other), greatest(_tile, _other)) AS _key",
            "* EXCEPT (_signature, _n_tiles, _tile, _other)",
        )
        .repartition(get_shuffle_partitions(sets.sparkSession), "_key")
    )
    # Tokens that collide on a mask bit may be shared without being counted, so add them to the upper bound.
    # Compare groups by subtraction to keep a single join key, which makes the sort faster.
    mask_overlap = " + ".join(f"bit_count(a.{name} & b.{name})" for name in masks)
    is_candidate = expr(
        f"a._key = b._key AND {mask_overlap} + least(a._folded, b._folded) >= {min_overlap} "
        "AND a._set < b._set AND a._group - b._group = 0"
    )
    pairs = keyed.alias("a").join(keyed.alias("b").hint("merge"), is_candidate)
    return pairs.selectExpr("a._set AS _set_a", "b._set AS _set_b").distinct()


def _find_hot_signatures(
    sets: DataFrame, min_overlap: int, n_alternatives: int, hot_signature: int
) -> DataFrame:
    """Estimate each hot signature's tile count from a sample. Sampling error only affects load balancing."""
    sampling_factor = max(hot_signature // 20, 1)
    sample = sets.where(
        f"_n_sets > {hot_signature} AND pmod(hash(_set, 1), {sampling_factor}) = 0"
    )
    n_tiles = ceil(count("*") * sampling_factor / hot_signature).alias("_n_tiles")
    signatures = _signatures(sample, [], min_overlap, n_alternatives)
    return signatures.groupBy("_signature").agg(n_tiles).where("_n_tiles > 1")


def _mask(word: int) -> Column:
    """Build one 64-bit word of the token bitmask. Tokens beyond the mask width wrap around."""
    return expr(
        f"aggregate(_tokens, 0L, (bits, token) -> "
        f"if(shiftright(token, 6) & {_MASK_WORDS - 1} = {word}, bits | shiftleft(1L, token & 63), bits))"
    )


def _signatures(
    sets: DataFrame, carried: Sequence[str], min_overlap: int, n_alternatives: int
) -> DataFrame:
    """Generate signatures by hashing the group with each combination of ``_length`` tokens from one bucket."""
    n_buckets = f"coalesce({min_overlap - 1} div nullif(_length - 1, 0), 1)"
    remainder = f"{min_overlap - 1} - {n_buckets} * (_length - 1)"
    trimmed = sets.withColumn(
        "_tokens", expr(f"slice(_tokens, 1, int(size(_tokens) - ({remainder})))")
    )
    buckets = (
        f"transform(sequence(0, {n_buckets} - 1), "
        f"bucket -> filter(_tokens, token -> token div {n_alternatives} % {n_buckets} = bucket))"
    )
    combinations = trimmed.selectExpr(
        *carried, "_length", "_group AS _signature", f"explode({buckets}) AS _rest"
    )
    for step in range(_LONGEST):
        combinations = combinations.selectExpr(
            "*",
            f"posexplode(if({step} < _length, _rest, array(-1))) AS (_place, _token)",
        ).selectExpr(
            *carried,
            "_length",
            "xxhash64(_signature, _token) AS _signature",
            "slice(_rest, _place + 2, size(_rest)) AS _rest",
        )
    return combinations.select(*carried, "_signature")
