"""CSV and JSON exports for consumers outside the lake. Each export is a directory of part files."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from examlake.operators.rows import preview
from examlake.sources.folders import require_safe_to_overwrite

# Spark's text formats truncate timestamps to milliseconds by default.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Standard CSV escapes quotes by doubling and preserves whitespace. Spark's defaults differ on both.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(frame: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Overwrite ``path`` with CSV. Nulls are written as empty fields and empty strings as ``""``."""
    require_safe_to_overwrite(frame.sparkSession, path)
    writer = frame.write.options(**_CSV_OPTIONS, **TIMESTAMP_FORMAT_OPTIONS)
    writer.csv(path, mode="overwrite", encoding=encoding)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read :func:`write_csv` output, failing on any schema mismatch. Empty strings are read as null."""
    return spark.read.csv(
        path,
        schema=schema,
        encoding=encoding,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def write_json_lines(frame: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON object per row, including null fields."""
    require_safe_to_overwrite(frame.sparkSession, path)
    frame.write.options(**TIMESTAMP_FORMAT_OPTIONS).json(
        path, mode="overwrite", ignoreNullFields=False
    )


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def preview_json(
    frame: DataFrame, order_by: Sequence[str], key: str | None = None, n_rows: int = 5
) -> str:
    """Format the first rows as ``{column: {row: value}}`` JSON for logs, indexed by ``key`` or position."""
    rows = preview(frame, order_by, n_rows).collect()
    labels = [row[key] for row in rows] if key else range(len(rows))
    columns = {
        column: {str(label): row[column] for label, row in zip(labels, rows)}
        for column in frame.columns
        if column != key
    }
    return json.dumps(columns, ensure_ascii=False, default=str)
