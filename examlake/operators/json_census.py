"""Field discovery and profiling for schemaless JSON."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, regexp_replace

from examlake.operators.strict_json import WHITE_SPACE, ParsedJson
from examlake.shipping import register_module_by_value

register_module_by_value(__name__)

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_FIELD_NAME_PATTERN = rf'"{_STRING_BODY}"{WHITE_SPACE}:'
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_json_fields(df: DataFrame, column: str, seen_at_col: str) -> DataFrame:
    """Return each ``field_path`` and ``json_type`` in the JSON objects of ``column``, at any depth.

    Paths use dot notation, with ``[]`` for array elements. ``n_messages`` counts the objects that
    contain the field, and ``first_seen`` is their minimum ``seen_at_col``. Objects are first normalized to
    their shapes by emptying strings and zeroing numbers, so only distinct shapes are traversed.
    """
    parsed = ParsedJson.of(df, column)
    strings_emptied = regexp_replace(
        column, rf'({_FIELD_NAME_PATTERN})|("){_STRING_BODY}(")', "$1$2$3"
    )
    shape = regexp_replace(
        strings_emptied,
        rf'\G((?:"{_STRING_BODY}"|[^"0-9-]++)*+)[0-9-][0-9.eE+-]*+',
        "$1 0",
    )
    shapes = (
        parsed.frame.where(parsed.is_object())
        .groupBy(shape.alias("shape"))
        .agg(count("*").alias("n_messages"), F.min(seen_at_col).alias("first_seen"))
    )
    fields_type = pa.list_(
        pa.struct({"field_path": pa.string(), "json_type": pa.string()})
    )

    def extract_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [
                list(_extract_field_types(json.loads(text)))
                for text in batch["shape"].to_pylist()
            ]
            yield batch.drop_columns("shape").append_column(
                "fields", pa.array(fields, fields_type)
            )

    schema = (
        f"n_messages bigint, first_seen {dict(df.dtypes)[seen_at_col]}, "
        "fields array<struct<field_path: string, json_type: string>>"
    )
    return (
        shapes.mapInArrow(extract_fields, schema)
        .select("n_messages", "first_seen", inline("fields"))
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_seen").alias("first_seen"),
        )
    )


def _extract_field_types(shape: dict) -> set[tuple[str, str]]:
    fields, stack = set(), list(shape.items())
    while stack:
        path, value = stack.pop()
        # A JSON escape can produce an unpaired surrogate, which cannot be encoded as UTF-8.
        fields.add((path.encode(errors="replace").decode(), _TYPE_NAMES[type(value)]))
        if isinstance(value, dict):
            stack.extend((f"{path}.{name}", child) for name, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", child) for child in value)
    return fields
