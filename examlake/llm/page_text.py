"""Extract the main text of web pages by diffing each page against its neighbours on the same host.

Pages with similar URLs are built from the same template. Lines that they share in the same order
are treated as boilerplate; the rest is the main content.
"""

from collections.abc import Iterator
from itertools import chain, zip_longest
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_size,
    asc,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    desc,
    greatest,
    inline,
    last,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from examlake.llm.alignment import longest_common_subsequence
from examlake.llm.arrays import iter_chunk_slices
from examlake.llm.html_lines import parse_page
from examlake.operators.joins import join_lookup, salted_join
from examlake.shipping import register_module_by_value
from examlake.workspace import checkpoint, scratch_table

register_module_by_value(__name__)

_URL_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)[^/?#]*([^?#]*)\??([^#]*)"
# Tracking and session parameters identify visits rather than pages.
_TRACKING_PARAM_PATTERN = (
    r"(?i)&(?:utm(?:_\w+)?|gclid|fbclid|phpsessid|j?sessionid)=[^&]*"
)
_N_REFERENCE_PAGES = 2
_LINES_TYPE = pa.list_(pa.struct({"text": pa.string(), "is_prose": pa.bool_()}))
_PARSED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "title": pa.string(),
        "lines": _LINES_TYPE,
    }
)
_TEMPLATE_MASK_SCHEMA = pa.schema(
    {"page": pa.int64(), "template": pa.list_(pa.bool_())}
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_template_lines`` (lines removed) for each row.

    Each page is aligned by longest common subsequence with two reference pages, those with the nearest
    paths on its host. Only lines shared with both are removed, which preserves an article that one
    neighbour reprints. Pages with the same lines, or the same path and title, are duplicates and are
    skipped as references, however many there are. If all paths and titles of a host have the same
    lines, query strings are used to distinguish and order its pages. Markup covers the cases that
    diffing cannot: marked-up ads and comments are removed even though they vary, and the paragraphs of
    a marked-up article are kept even when shared.

    Null or empty HTML gives empty text. A page with no host, or with only duplicates on its host, is
    cleaned using markup alone. Duplicate rows each produce an output row. Lines are joined by newlines.
    """
    raw = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    path = regexp_extract("url", _URL_PATTERN, 2)
    query = concat(lit("&"), nullif(regexp_extract("url", _URL_PATTERN, 3), lit("")))
    parsed = scratch_table(
        raw.mapInArrow(_parse_pages, from_arrow_schema(_PARSED_SCHEMA)).select(
            monotonically_increasing_id().alias("page"),
            "page_id",
            "url",
            lower(regexp_extract("url", _URL_PATTERN, 1)).alias("host"),
            concat(path, lit(" "), F.hex(crc32("title"))).alias("place"),
            coalesce(regexp_replace(query, _TRACKING_PARAM_PATTERN, ""), lit("")).alias(
                "query"
            ),
            col("lines.text").alias("lines"),
            col("lines.is_prose").alias("is_prose"),
            transform("lines.text", lambda line: F.hash(line)).alias("outline"),
        )
    )
    outlines = parsed.where("host <> '' AND size(outline) > 0").drop(
        "page_id", "url", "lines"
    )
    outlines = _split_by_query(outlines)
    with_neighbours = salted_join(
        outlines, _find_neighbours(outlines), ["host", "place"], "inner"
    )
    template_masks = with_neighbours.mapInArrow(
        _detect_template_lines, from_arrow_schema(_TEMPLATE_MASK_SCHEMA)
    )

    content_lines = zip_with(
        "lines", "template", lambda line, in_template: when(~in_template, line)
    )
    n_deleted = array_size(F.filter("template", lambda in_template: in_template))
    return join_lookup(
        parsed.select("page", "page_id", "url", "lines"), template_masks, ["page"]
    ).select(
        "page_id",
        "url",
        array_join(coalesce(content_lines, "lines"), "\n").alias("text"),
        coalesce(n_deleted, lit(0)).alias("n_template_lines"),
    )


def _split_by_query(outlines: DataFrame) -> DataFrame:
    """Append the query string to the page key (``place``) on hosts where all keys have the same lines."""
    page_keys = outlines.groupBy("host", "place").agg(
        F.min("outline").alias("outline"),
        (F.min("query") != F.max("query")).alias("has_queries"),
    )
    needs_query = (F.min("outline") == F.max("outline")) & bool_or("has_queries")
    hosts = (
        page_keys.groupBy("host").agg(needs_query.alias("by_query")).where("by_query")
    )
    page_key = concat_ws(" ", "place", when(col("by_query"), col("query")))
    return (
        join_lookup(outlines, hosts, ["host"])
        .withColumn("place", page_key)
        .drop("query", "by_query")
    )


def _find_neighbours(outlines: DataFrame) -> DataFrame:
    """Find the nearest distinct outlines (line hashes) ``before`` and ``after`` each page key of a host.

    Keys are range-partitioned evenly, so a large host is spread across tasks, and each partition is
    searched independently. Neighbours can be any distance away, but only the outlines nearest a
    partition's boundaries matter to other partitions. A second pass over those finds the rest.

    A page may differ from its key's representative outline and still duplicate the outlines of all
    other keys. ``last_resort`` gives it the same reference outline that those duplicates use.
    """
    page_keys = outlines.groupBy("host", "place").agg(F.min("outline").alias("outline"))
    partitioned = checkpoint(
        page_keys.repartitionByRange("host", "place").withColumn(
            "range", spark_partition_id()
        )
    )
    local_neighbours = _with_nearest_outlines(partitioned, ["host", "range"])
    boundary_outlines = (
        local_neighbours.where("size(before) = 0 OR size(after) = 0")
        .repartition("host")
        .select(
            "host",
            "range",
            inline(concat("before", array(struct("place", "outline")), "after")),
        )
        .distinct()
    )
    cross_partition_neighbours = (
        _with_nearest_outlines(boundary_outlines, ["host"])
        .groupBy("host", "range")
        .agg(
            min_by("before", "place").alias("earlier"),
            max_by("after", "place").alias("later"),
        )
        # Only a partition's first and last host can cross a boundary: at most two rows per partition.
        .where("size(earlier) > 0 OR size(later) > 0")
    )
    return (
        local_neighbours.join(
            broadcast(cross_partition_neighbours), ["host", "range"], "left"
        )
        .withColumn("before", coalesce(concat("before", "earlier"), "before"))
        .withColumn("after", coalesce(concat("after", "later"), "after"))
        .withColumns(
            {side: _first_distinct_outlines(col(side)) for side in ("before", "after")}
        )
        .withColumn(
            "last_resort",
            when(greatest(size("before"), size("after")) == 1, col("outline")),
        )
        .select("host", "place", "before", "after", "last_resort")
    )


def _with_nearest_outlines(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add ``before`` and ``after``: the nearest page keys in the group with mutually distinct outlines.

    Each side holds one extra entry, since one may duplicate the page itself. The entries form a
    move-to-front list: each row goes to the front and shifts back the entries ahead of its own outline.
    """
    for side, order in (("before", asc("place")), ("after", desc("place"))):
        preceding_rows = (
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slot_cols = [f"{side}_{n}" for n in range(_N_REFERENCE_PAGES + 1)]
        previous_entry = struct("place", "outline")
        should_shift = lit(True)
        for slot_col in slot_cols:
            df = df.withColumn(
                slot_col,
                last(when(should_shift, previous_entry), True).over(preceding_rows),
            )
            previous_entry = col(slot_col)
            should_shift &= previous_entry["outline"] != col("outline")
        df = df.withColumn(side, array_compact(array(*slot_cols))).drop(*slot_cols)
    return df


def _first_distinct_outlines(entries: Column) -> Column:
    deduplicated = F.filter(
        entries,
        lambda entry, i: array_position(entries["outline"], entry["outline"]) == i + 1,
    )
    return F.slice(deduplicated, 1, _N_REFERENCE_PAGES + 1)


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["html"]):
            pages = batch[chunk]
            titles, lines = zip(
                *(parse_page(html or "") for html in pages["html"].to_pylist())
            )
            yield pa.record_batch(
                [pages["page_id"], pages["url"], titles, lines], schema=_PARSED_SCHEMA
            )


def _detect_template_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield template line masks for the pages that have at least one line to remove."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            pages = batch.slice(start, 500).to_pylist()
            masks = (
                {"page": page["page"], "template": _template_line_mask(page)}
                for page in pages
            )
            yield pa.RecordBatch.from_pylist(
                [mask for mask in masks if any(mask["template"])], _TEMPLATE_MASK_SCHEMA
            )


def _template_line_mask(page: dict) -> list[bool]:
    alignments = [
        set(longest_common_subsequence(page["outline"], ref))
        for ref in _select_reference_outlines(page)
    ]
    shared_indices = set.intersection(*alignments) if alignments else ()
    return [
        i in shared_indices and not is_prose
        for i, is_prose in enumerate(page["is_prose"])
    ]


def _select_reference_outlines(page: dict) -> list[list[int]]:
    """Select the outlines with the most similar paths, skipping duplicates of the page or of each other."""
    sides = (
        [other for other in page[side] if other["outline"] != page["outline"]]
        for side in ("before", "after")
    )
    candidates = list(filter(None, chain.from_iterable(zip_longest(*sides))))
    candidates.sort(
        key=lambda candidate: -len(commonprefix([page["place"], candidate["place"]]))
    )
    references = []
    for outline in [candidate["outline"] for candidate in candidates] or [
        page["last_resort"]
    ]:
        if outline not in (None, page["outline"], *references):
            references.append(outline)
    return references[:_N_REFERENCE_PAGES]
