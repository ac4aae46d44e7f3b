"""Joins that handle data skew, where one key accounts for a large share of the rows."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_max,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from examlake.functions.quoting import identifier
from examlake.session import get_shuffle_partitions
from examlake.workspace import (
    Measured,
    broadcast_limit,
    checkpoint,
    checkpoint_with_metrics,
)

SALT_COLUMN = "_salt"
# Splits hash to arbitrary tasks, so many small splits balance better than a few large ones that may collide.
_SPLITS_PER_TASK = 8
# Six keys per 64-bit word at four bits per key give a Bloom filter false positive rate of about 1 in 70.
_KEYS_PER_WORD, _BITS_PER_KEY = 6, 4
_BROADCAST_BYTES_PER_WORD = 64


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``lookup`` to ``rows`` on ``keys`` using null-safe equality.

    The lookup is measured first and broadcast if it fits the limit, so ``rows`` is not shuffled. Otherwise,
    a salted shuffle join is used, with a Bloom filter dropping most unmatched rows for inner and semi joins.
    """
    measured = (
        lookup if isinstance(lookup, Measured) else checkpoint_with_metrics(lookup)
    )
    if measured.fits_broadcast:
        return join_null_safe(rows, broadcast(measured.frame), keys, how)
    if how in ("inner", "left_semi"):
        rows = _bloom_prefilter(rows, measured, keys)
    return salted_join(rows, measured.frame, keys, how)


def _bloom_prefilter(
    rows: DataFrame, lookup: Measured, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys may be in ``lookup``, without shuffling ``rows``.

    Each key sets a few bits in one word of a Bloom filter. The filter size is capped at the broadcast
    limit; beyond that the false positive rate rises, but there are never false negatives.
    """
    max_words = broadcast_limit(rows.sparkSession) // _BROADCAST_BYTES_PER_WORD
    n_words = max(1, min(lookup.n_rows // _KEYS_PER_WORD, max_words))
    key_hash = xxhash64(*keys)
    word = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in positions),
    )
    bloom = checkpoint(
        lookup.frame.groupBy(word.alias("_filter_word")).agg(
            bit_or(bits).alias("_filter_bits")
        )
    )
    might_contain = (word == col("_filter_word")) & (
        bits.bitwiseAND(col("_filter_bits")) == bits
    )
    return rows.join(broadcast(bloom), might_contain, "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join in which null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each hot key and the number of salts it needs.

    The split size is a fixed fraction of all rows, so the result has at most a few rows per shuffle task.
    """
    n_splits = _SPLITS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    key_counts = rows.groupBy(xxhash64(*keys).alias("_key_hash")).count()
    split_size = key_counts.select(ceil(F.sum("count") / n_splits)).scalar()
    salt_counts = key_counts.select(
        "_key_hash", ceil(col("count") / split_size).alias("_n_salts")
    )
    return checkpoint(salt_counts.where(col("_n_salts") > 1))


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a shuffle join that salts hot keys and replicates lookup rows for those keys only."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Copied lookup rows would show in a {how!r} join.")
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"Keys {list(keys)} must have the same types on both sides to hash alike."
        )
    hot_keys = find_hot_keys(rows, keys)
    salted = assign_salt(rows, keys, hot_keys)
    replicated = replicate_per_salt(lookup, keys, hot_keys)
    return join_null_safe(salted, replicated, [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def assign_salt(rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame) -> DataFrame:
    """Assign each row one of its key's salts by hashing its input partition ID and content.

    The partition ID spreads exact duplicates. Unlike a random number or a row counter, both inputs
    stay the same when a retried task reads its rows in a different order.
    """
    hashable_columns = [
        identifier(n) for n, t in rows.dtypes if "map<" not in t and "variant" not in t
    ]
    row_hash = xxhash64(spark_partition_id(), *hashable_columns)
    return _with_salt(rows, keys, hot_keys, lambda n_salts: pmod(row_hash, n_salts))


def replicate_per_salt(
    lookup: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    return _with_salt(
        lookup, keys, hot_keys, lambda n_salts: explode(sequence(lit(0), n_salts - 1))
    )


def _with_salt(
    frame: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_fn: Callable[[Column], Column],
) -> DataFrame:
    joined = frame.withColumn("_key_hash", xxhash64(*keys)).join(
        broadcast(hot_keys), "_key_hash", "left"
    )
    return joined.withColumn(SALT_COLUMN, salt_fn(coalesce("_n_salts", lit(1)))).drop(
        "_key_hash", "_n_salts"
    )


def require_unique_key(tables: Sequence[DataFrame], key: str) -> None:
    """Raise ``ValueError`` unless ``key`` is non-null and unique in each table. One job checks all tables."""
    tagged_keys = (
        table.select(lit(i).alias("_table"), key) for i, table in enumerate(tables)
    )
    key_counts = reduce(DataFrame.union, tagged_keys).groupBy("_table", key).count()
    violation = key_counts.where((col("count") > 1) | col(key).isNull()).first()
    if violation:
        raise ValueError(
            f"{key} is not a unique key of table {violation['_table']}: "
            f"{violation[key]!r} occurs {violation['count']} time(s)"
        )


def join_on_row_key(base: DataFrame, *features: DataFrame, key: str) -> DataFrame:
    """Full outer join the tables on a unique row key.

    Distributed rows have no position, so a key is the only safe way to align them. A union and aggregation
    shuffles the values once; chained full joins would reshuffle the growing result for every table.
    """
    tables = [base, *features]
    columns = [name for table in tables for name in table.columns if name != key]
    if len(set(columns)) < len(columns):
        raise ValueError(f"Tables may share only {key!r}, but hold {columns}")
    tagged_tables = (
        table.withColumn("_table", lit(i)) for i, table in enumerate(tables)
    )
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_tables
    )
    max_count = array_max(
        array(*(count_if(col("_table") == i) for i in range(len(tables))))
    )
    values = (any_value(name, True).alias(name) for name in columns)
    n_violations = count_if((col("_most") > 1) | isnull(key))
    aligned = checkpoint_with_metrics(
        unioned.groupBy(key).agg(*values, max_count.alias("_most")), faults=n_violations
    )
    if aligned.metrics["faults"]:
        require_unique_key(tables, key)
    return aligned.frame.drop("_most")
