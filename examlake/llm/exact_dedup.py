"""Exact deduplication: group by a 128-bit content hash, then verify matches byte by byte."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from examlake.llm.documents import (
    ROW_KEY,
    nest_original_columns,
    row_key,
    text_or_empty,
)
from examlake.operators.joins import join_lookup
from examlake.workspace import checkpoint_with_metrics, scratch_table


def content_hash(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 digest."""
    return unhex(substring(sha2(text, 256), 1, 32))


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` selects the "smallest" or "largest" id in each group of identical texts. Null text is
    treated as empty. A null id is selected only if the group has no non-null id. Duplicate rows all
    count towards ``group_size``, and exactly one row per group is ``kept``. Other columns are ignored.
    """
    canonical_id = min_by("doc_id", _rank("doc_id", keep))
    hashed_docs = docs.select(*row_key(), text_or_empty().alias("text")).withColumns(
        {"hash": hash_of(col("text")), "text_sha256": sha2("text", 256)}
    )
    digests = scratch_table(
        hashed_docs.groupBy(*ROW_KEY, "hash", "text_sha256").count()
    )
    duplicate_hashes = (
        digests.groupBy("hash")
        .agg(F.sum("count").alias("n"))
        .where("n > 1")
        .select("hash")
    )

    # Grouping by text performs the byte comparison. With partial aggregation, each task shuffles a
    # text only once, so a large duplicate group does not cause skew.
    groups = (
        join_lookup(
            hashed_docs.select("doc_id", "hash", "text"),
            duplicate_hashes,
            ["hash"],
            "left_semi",
        )
        .groupBy("hash", "text")
        .agg(canonical_id.alias("keep_id"), count("*").alias("group_size"))
    )
    groups_by_hash = checkpoint_with_metrics(groups.drop("text"), scratch_table)
    hash_collisions = checkpoint_with_metrics(
        groups_by_hash.frame.groupBy("hash").count().where("count > 1").select("hash")
    )
    members = join_lookup(
        join_lookup(digests, hash_collisions, ["hash"], "left_anti"),
        groups_by_hash,
        ["hash"],
    )
    if hash_collisions.n_rows:
        colliding_docs = (
            join_lookup(hashed_docs, hash_collisions, ["hash"], "left_semi")
            .groupBy(*hashed_docs.columns)
            .count()
        )
        colliding_groups = join_lookup(groups, hash_collisions, ["hash"], "left_semi")
        members = members.unionByName(
            join_lookup(colliding_docs, colliding_groups, ["hash", "text"]).drop("text")
        )

    keep_id = coalesce("keep_id", "doc_id")
    return members.withColumn("copy", explode(sequence(lit(1), "count"))).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (col("doc_id").eqNullSafe(keep_id) & (col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, with all columns unchanged.

    The canonical row is selected in the same aggregation that compares the texts, which avoids joining
    keep flags back to the corpus. Ties on id and text are broken by a hash of the full row.
    """
    rank = _rank("row.doc_id", keep)
    hashed_docs = nest_original_columns(docs, hash_of(text_or_empty()).alias("hash"))
    docs_with_counts = join_lookup(
        hashed_docs, hashed_docs.groupBy("hash").count().where("count > 1"), ["hash"]
    )
    canonical_row = min_by("row", struct(isnull(rank), rank, xxhash64(to_json("row"))))
    deduplicated_docs = (
        docs_with_counts.where("count > 1")
        .groupBy("hash", text_or_empty("row.text"))
        .agg(canonical_row.alias("row"))
    )
    return (
        docs_with_counts.where(isnull("count"))
        .select("row")
        .union(deduplicated_docs.select("row"))
        .select("row.*")
    )


def _rank(id_column: str, keep: str) -> Column:
    """Return a sort key that is lowest for the id to keep and null for a null id."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    doc_id = col(id_column).cast("long")
    return doc_id if keep == "smallest" else bitwise_not(doc_id)
