"""Readers for delimited files that map columns by name, using each file's own header.

Spark's CSV reader maps fields by position, so a file with reordered or missing columns would
silently populate the wrong columns. Here each file's header is resolved once to the indices of the
requested columns, and lines are split and cast with built-in expressions. Each record must be a
single line; use :mod:`examlake.sources.standard_csv` for files with multiline quoted fields.
"""

import re
from abc import ABC, abstractmethod
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    sha1,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from examlake.functions.numbers import NUMBER_TYPES, parse_number
from examlake.functions.quoting import identifier, literal
from examlake.operators.joins import join_lookup
from examlake.operators.rows import with_column_evaluated_once
from examlake.sources import folders
from examlake.sources.task_files import iter_body_blocks, read_first_line
from examlake.workspace import Measured, checkpoint_with_metrics

MAX_COLUMNS = 10_000
_BLOCKS_PER_BATCH = 100


class Field(NamedTuple):
    """A column to read: its output name, its SQL type, and its name in the file headers."""

    name: str
    sql_type: str
    heading: str


def build_schema_ddl(fields: Sequence[Field]) -> str:
    return ", ".join(f"{identifier(field.name)} {field.sql_type}" for field in fields)


@dataclass(frozen=True)
class Dialect:
    """Format options for delimited files. Quotes inside quoted fields are escaped by doubling."""

    separator: str = ","
    encoding: str = "UTF-8"
    quoted: bool = True
    decimal_mark: str = "."
    missing: tuple[str, ...] = ("",)
    skip_repeated_headers: bool = False

    def __post_init__(self):
        if len(self.separator) != 1:
            raise ValueError(
                f"The separator must be one character, got {self.separator!r}"
            )

    def decode_sql(self, data: str) -> str:
        """Build SQL to decode bytes. Invalid UTF-8 becomes U+FFFD, whereas ``decode`` would fail the job."""
        if self.encoding.upper() == "UTF-8":
            return f"make_valid_utf8(CAST({data} AS STRING))"
        return f"decode({data}, {literal(self.encoding)})"

    def split_sql(self, line: str) -> str:
        """Build SQL to split a line into an array of fields, preserving their quotes."""
        sep = re.escape(self.separator)
        plain_split = f"split({line}, {literal(sep)}, -1)"
        if not self.quoted:
            return plain_split
        field_pattern = literal(rf'{sep}("(?:[^"]++|"")*+"(?={sep}|\z)|[^{sep}]*+)')
        quoted_split = f"regexp_extract_all(concat({literal(self.separator)}, {line}), {field_pattern}, 1)"
        return f"""if(contains({line}, '"'), {quoted_split}, {plain_split})"""

    def unquote_sql(self, field: str) -> str:
        if not self.quoted:
            return field
        inner_text = f"substring({field}, 2, length({field}) - 2)"
        return f"""if({field} LIKE '"%"', replace({inner_text}, '""', '"'), {field})"""

    def value_sql(self, field: str) -> str:
        """Build SQL that returns a field's unquoted text, or null if it matches a missing-value token."""
        null_tokens = [
            *self.missing,
            *(f'"{token}"' for token in self.missing if self.quoted),
        ]
        null_tokens_sql = ", ".join(map(literal, null_tokens)) or "NULL"
        return f"if({field} IN ({null_tokens_sql}), NULL, {self.unquote_sql(field)})"

    def typed(self, field: Field) -> Column:
        """Cast the string column for ``field`` to its SQL type. Invalid or out-of-range numbers become null."""
        if field.sql_type == "string":
            return expr(identifier(field.name))
        return parse_number(field.name, field.sql_type, self.decimal_mark).alias(
            field.name
        )


def _strip_cr_sql(line: str) -> str:
    """Build SQL to strip the CR of a CRLF line ending. Slices bytes to avoid counting characters."""
    stripped_bytes = f"substring(CAST({line} AS BINARY), 1, octet_length({line}) - 1)"
    return rf"if(endswith({line}, '\r'), CAST({stripped_bytes} AS STRING), {line})"


class DelimitedFiles(ABC):
    """A set of delimited files, read as one table."""

    dialect: Dialect
    spreads_lines_evenly = False

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return one row per file with its ``header`` and column ``names``. Repeats of a name are null."""

    @abstractmethod
    def _body(self, headings: Sequence[str]) -> DataFrame:
        """Return each ``line`` after the header, with the columns added by :meth:`_with_layout`."""

    def _with_layout(self, files: DataFrame, headings: Sequence[str] = ()) -> DataFrame:
        """Parse ``header`` into ``names`` and ``places``, the index of each of ``headings`` (-1 if absent)."""
        split_sql = self.dialect.split_sql("header")
        names_sql = (
            f"transform({split_sql}, name -> {self.dialect.unquote_sql('name')})"
        )
        files = with_column_evaluated_once(
            files, "_written", expr(f"if(header = '', array(), {names_sql})")
        )
        dedup_sql = (
            "(name, i) -> if(array_position(_written, name) = i + 1, name, NULL)"
        )
        indices_sql = ", ".join(
            f"array_position(_written, {literal(name)}) - 1" for name in headings
        )
        return files.selectExpr(
            "* EXCEPT (_written)",
            f"inline(array(struct(transform(_written, {dedup_sql}) AS names, "
            f"CAST(array({indices_sql}) AS array<int>) AS places)))",
        )

    def lines(self, fields: Sequence[Field] = ()) -> DataFrame:
        """Return each non-empty ``line`` after the header, with a string column for each of ``fields``.

        ``fault`` is ``repeated_header`` or ``field_count`` for lines that are not valid records.
        """
        body = self._body([field.heading for field in fields]).where("line <> ''")
        is_repeated_header = (
            "line = header" if self.dialect.skip_repeated_headers else "false"
        )
        return with_column_evaluated_once(
            body, "parts", expr(self.dialect.split_sql("line"))
        ).selectExpr(
            "*",
            f"CASE WHEN {is_repeated_header} THEN 'repeated_header' "
            "WHEN size(parts) <> size(names) THEN 'field_count' END AS fault",
            *(
                f"{self.dialect.value_sql(f'get(parts, places[{i}])')} AS {identifier(field.name)}"
                for i, field in enumerate(fields)
            ),
        )

    def read(
        self, fields: Sequence[Field] | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return one typed row per record, with the metadata columns listed in ``keep`` first.

        Absent columns, missing values and invalid numbers are null, and strings are not trimmed. If
        ``fields`` is omitted, the schema is inferred, which costs an extra pass over all files.
        """
        fields = self.infer_fields() if fields is None else fields
        # Use positional aliases to avoid name collisions with the line metadata columns.
        aliased_fields = [
            field._replace(name=f"_field{i}") for i, field in enumerate(fields)
        ]
        records = self.lines(aliased_fields).where("fault IS NULL")
        typed_records = records.select(*keep, *map(self.dialect.typed, aliased_fields))
        return typed_records.toDF(*keep, *(field.name for field in fields))

    def count_skipped(self) -> dict[str, int]:
        """Count the non-empty lines that :meth:`read` skips, grouped by ``fault``."""
        return dict(
            self.lines().where("fault IS NOT NULL").groupBy("fault").count().collect()
        )

    def describe_columns(self) -> DataFrame:
        """Profile each column, returning counts and the narrowest type that fits all its values."""
        cells = (
            self.lines()
            .where("fault IS NULL")
            .selectExpr("inline(arrays_zip(names, parts)) AS (column_name, part)")
            .selectExpr("column_name", f"{self.dialect.value_sql('part')} AS text")
            .where("text IS NOT NULL")
        )
        types = [*NUMBER_TYPES, "string"]
        numeric_ranks = [
            when(
                parse_number("text", sql_type, self.dialect.decimal_mark).isNotNull(),
                rank,
            )
            for rank, sql_type in enumerate(NUMBER_TYPES)
        ]
        string_rank = lit(types.index("string"))
        value_ranks = cells.select(
            "column_name", coalesce(*numeric_ranks, string_rank).alias("width")
        )
        header_columns = self.headers().selectExpr(
            "posexplode(names) AS (place, column_name)"
        )
        return (
            value_ranks.unionByName(header_columns, allowMissingColumns=True)
            .where("column_name IS NOT NULL")
            .groupBy("column_name")
            .agg(
                get(lit(types), coalesce(F.max("width"), string_rank)).alias(
                    "inferred_type"
                ),
                count("place").alias("n_files"),
                count("width").alias("n_values"),
                count_if(col("width") == string_rank).alias("n_non_numeric"),
                F.min("place").alias("first_place"),
            )
        )

    def infer_fields(self) -> list[Field]:
        columns = (
            self.describe_columns()
            .orderBy("first_place", "column_name")
            .take(MAX_COLUMNS + 1)
        )
        if len(columns) > MAX_COLUMNS:
            raise ValueError(
                f"The files name over {MAX_COLUMNS} columns; do they all have headers?"
            )
        return [
            Field(row.column_name, row.inferred_type, row.column_name)
            for row in columns
        ]


@dataclass(frozen=True)
class FileTable(DelimitedFiles):
    """Delimited files stored one per row of a DataFrame, as bytes in the ``content`` column.

    Each line includes the table's other columns and a 1-based ``line_no``. Files are split into blocks
    of lines and distributed across the cluster, so a large file does not cause a straggler task.
    """

    files: DataFrame
    content: str
    dialect: Dialect
    block_bytes: int = 256 * 1024
    spreads_lines_evenly = True

    def _with_header(self) -> DataFrame:
        first_line = (
            rf"substring_index(CAST({identifier(self.content)} AS STRING), '\n', 1)"
        )
        data = f"CAST({first_line} AS BINARY)"
        without_bom = f"substring({data}, if(startswith({data}, X'{BOM_UTF8.hex()}'), {len(BOM_UTF8) + 1}, 1))"
        header = _strip_cr_sql(self.dialect.decode_sql(without_bom))
        return self.files.withColumn("header", expr(header))

    def headers(self) -> DataFrame:
        return self._with_layout(self._with_header().drop(self.content))

    def _blocks(self) -> DataFrame:
        """Return each ``_block`` of complete lines after the header, with its starting ``_line_no``.

        Files are split as raw bytes outside the JVM. Decoding and splitting a whole file with Spark
        functions would keep several copies of it on the heap.
        """
        content_col = self.content
        block_bytes = self.block_bytes

        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = (
                    (row_index, line_no, block)
                    for row_index, data in enumerate(batch[content_col])
                    for line_no, block in iter_body_blocks(
                        data.as_py() or b"", block_bytes
                    )
                )
                for block_batch in batched(blocks, _BLOCKS_PER_BATCH):
                    row_indices, line_nos, block_data = map(pa.array, zip(*block_batch))
                    metadata = batch.drop_columns(content_col).take(row_indices)
                    yield metadata.append_column("_line_no", line_nos).append_column(
                        "_block", block_data
                    )

        files = self._with_header()
        block_schema = StructType().add("_line_no", "long").add("_block", "binary")
        return files.mapInArrow(
            split_into_blocks,
            StructType([*files.drop(content_col).schema, *block_schema]),
        )

    def _body(self, headings: Sequence[str]) -> DataFrame:
        lines_sql = rf"posexplode(split({self.dialect.decode_sql('_block')}, '\n')) AS (_place, _line)"
        # Partition by hash: round-robin would make each task buffer and sort all of its blocks first.
        rebalanced = (
            self._blocks()
            .selectExpr("*", "xxhash64(*) AS _hash")
            .hint("rebalance", "_hash")
        )
        return (
            self._with_layout(rebalanced, headings)
            .selectExpr("* EXCEPT (_block, _hash)", lines_sql)
            .selectExpr(
                "* EXCEPT (_line_no, _place, _line)",
                "_line_no + _place AS line_no",
                f"{_strip_cr_sql('_line')} AS line",
            )
        )


@dataclass(frozen=True)
class FileSet(DelimitedFiles):
    """Delimited files of any size in a directory or matching a glob. Each line includes ``file_path``.

    Spark splits large uncompressed files across tasks; only each file's first line is read separately.
    """

    spark: SparkSession
    location: str
    dialect: Dialect

    @cached_property
    def _selection(self) -> dict:
        """Reader arguments that select the files. No matches gives an empty result rather than an error.

        Spark looks up each glob match individually, so a flat directory is listed and filtered instead.
        """
        directory, _, name = self.location.rpartition("/")
        if "*" in name and folders.is_flat_directory(self.spark, directory):
            return {"path": [directory], "pathGlobFilter": name}
        return {
            "path": (
                [self.location]
                if folders.has_glob_match(self.spark, self.location)
                else []
            )
        }

    def _scan(self, file_format: str, **options) -> DataFrame:
        return self.spark.read.load(format=file_format, **self._selection, **options)

    @cached_property
    def _first_lines(self) -> Measured:
        encoding = self.dialect.encoding

        def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lines = (
                    read_first_line(unquote(uri))
                    for uri in batch["file_path"].to_pylist()
                )
                headers = [line.decode(encoding, "replace") for line in lines]
                yield batch.append_column("header", pa.array(headers, pa.string()))

        files = self._scan("binaryFile").select("_metadata.file_path")
        return checkpoint_with_metrics(
            files.mapInArrow(read_headers, "file_path string, header string")
        )

    def headers(self) -> DataFrame:
        return self._with_layout(self._first_lines.frame)

    def _plain_lines(self) -> DataFrame:
        if self.dialect.skip_repeated_headers:
            # The first line needs no special handling: it is skipped as a repeated header.
            lines = self._scan("text", lineSep="\n")
            data = "CAST(value AS BINARY)"
        else:
            # Only the CSV reader can skip just the first line of each file. Reading as Latin-1 preserves
            # every byte, and a quote and separator outside that charset keep the other lines intact.
            options = {
                "header": True,
                "lineSep": "\n",
                "sep": "\uffff",
                "quote": "\ufffe",
            }
            lines = self._scan(
                "csv", schema="value string", encoding="ISO-8859-1", **options
            )
            data = "encode(value, 'ISO-8859-1')"
        text = expr(self.dialect.decode_sql(data))
        decoded = with_column_evaluated_once(
            lines.select("_metadata.file_path", "value"), "text", text
        )
        return decoded.selectExpr("file_path", f"{_strip_cr_sql('text')} AS line")

    def _body(self, headings: Sequence[str]) -> DataFrame:
        lines = self._plain_lines()
        files = self._first_lines
        layouts = files.derive(self._with_layout(files.frame, headings), growth=4)
        if layouts.fits_broadcast:
            return join_lookup(lines, layouts, ["file_path"], "inner")
        # Many files share a few distinct headers, so two narrow lookup joins still avoid shuffling the lines.
        header_hashes = files.frame.withColumn("_layout", unhex(sha1("header")))
        layouts = self._with_layout(
            header_hashes.select("_layout", "header").distinct(), headings
        )
        lines = join_lookup(lines, header_hashes.drop("header"), ["file_path"], "inner")
        return join_lookup(lines, layouts, ["_layout"], "inner").drop("_layout")
