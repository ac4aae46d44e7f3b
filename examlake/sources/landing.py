"""Ingest files into a landing directory, from a DataFrame of file contents or from URLs."""

import hashlib
import http.client
import posixpath
import time
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from examlake.shipping import register_module_by_value
from examlake.sources import folders
from examlake.sources.task_files import (
    iter_chunks,
    open_file,
    sanitise_file_name,
    write_file,
)
from examlake.workspace import checkpoint

register_module_by_value(__name__)

_URL_SCHEMES = ("http://", "https://", "ftp://", "file://")
_RETRY_PAUSE_SECONDS = 0.2


def land_files(
    source_files: DataFrame, landing_dir: str, *, key: str, name: Column, content: str
) -> DataFrame:
    """Write each row's ``content`` to a file in ``landing_dir``, and return ``key`` and ``path``.

    The unique ``key`` is included in the file name, so files with the same ``name`` do not collide.
    Strings are written as UTF-8. Rows with null content get a null path.
    """
    spark = source_files.sparkSession
    folders.make_directory(spark, landing_dir)
    landing_uri = folders.qualify_path(spark, landing_dir)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for key_value, file_name, data in zip(*batch.columns):
                path = f"{landing_uri}/{sanitise_file_name(file_name.as_py(), key_value.as_py())}"
                if data.is_valid:
                    write_file(path, [data.as_buffer()])
                paths.append(path if data.is_valid else None)
            yield pa.record_batch(
                {key: batch[key], "path": pa.array(paths, pa.string())}
            )

    files = source_files.select(key, name.alias("_name"), col(content).cast("binary"))
    return checkpoint(
        files.mapInArrow(write_batches, f"{key} {dict(files.dtypes)[key]}, path string")
    )


class FetchError(Exception):
    """Raised when a source cannot be read. Landing storage errors are not wrapped and fail the task."""


def download(
    urls: DataFrame,
    landing_dir: str,
    *,
    fetch_from: Column | None = None,
    attempts: int = 2,
    timeout_seconds: float = 60,
    n_tasks: int | None = None,
    connections_per_task: int = 4,
) -> DataFrame:
    """Download each distinct ``source_url`` to ``landing_dir``, streaming in chunks on the executors.

    Returns ``source_url``, ``status`` (landed or failed), the ``n_bytes`` and ``sha256`` of the file
    as read back, ``landed_path``, and the last ``error`` for a failed URL. ``fetch_from`` maps
    ``source_url`` to a mirror. Up to ``n_tasks * connections_per_task`` requests run concurrently.
    A URL can point to any file the executors can read, so ``urls`` must come from a trusted source.
    """
    spark = urls.sparkSession
    folders.make_directory(spark, landing_dir)
    landing_uri = folders.qualify_path(spark, landing_dir)
    result_schema = pa.schema(
        {
            "source_url": pa.string(),
            "status": pa.string(),
            "n_bytes": pa.int64(),
            "sha256": pa.string(),
            "landed_path": pa.string(),
            "error": pa.string(),
        }
    )

    def fetch_one(request: dict) -> dict:
        return fetch(
            request["source_url"],
            request["location"],
            landing_uri,
            attempts,
            timeout_seconds,
        )

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                results = pool.map(fetch_one, batch.to_pylist())
                yield pa.RecordBatch.from_pylist(list(results), result_schema)

    requests = (
        urls.select("source_url")
        .dropna()
        .distinct()
        .withColumn("location", col("source_url") if fetch_from is None else fetch_from)
        .repartition(n_tasks or spark.sparkContext.defaultParallelism)
    )
    return checkpoint(
        requests.mapInArrow(
            fetch_batches,
            "source_url string, status string, n_bytes bigint, sha256 string, "
            "landed_path string, error string",
        )
    )


def fetch(
    url: str, location: str, landing_dir: str, attempts: int, timeout_seconds: float
) -> dict:
    """Download one URL with retries and return its status record."""
    url_hash = hashlib.sha256(url.encode()).hexdigest()[:32]
    path = f"{landing_dir}/{sanitise_file_name(posixpath.basename(url.partition('?')[0]), url_hash)}"
    last_error = None
    for attempt in range(attempts):
        time.sleep(attempt * _RETRY_PAUSE_SECONDS)
        try:
            write_file(path, _fetch_chunks(location, timeout_seconds))
        except FetchError as error:
            last_error = str(error)
            continue
        digest = hashlib.sha256()
        with open_file(path) as landed_file:
            for chunk in iter_chunks(landed_file):
                digest.update(chunk)
            metadata = {
                "n_bytes": landed_file.size(),
                "sha256": digest.hexdigest(),
                "landed_path": path,
            }
        return {"source_url": url, "status": "landed", **metadata}
    return {"source_url": url, "status": "failed", "error": last_error}


def _fetch_chunks(location: str, timeout_seconds: float) -> Iterator[bytes]:
    try:
        if location.lower().startswith(_URL_SCHEMES):
            with urllib.request.urlopen(location, timeout=timeout_seconds) as response:
                yield from iter_chunks(response)
                # Chunked reads do not raise if the connection closes early, so check for truncation.
                if getattr(response, "length", None):
                    raise FetchError(
                        f"The response ended {response.length} bytes early"
                    )
        else:
            with open_file(location) as stream:
                yield from iter_chunks(stream)
    except (OSError, ValueError, http.client.HTTPException) as error:
        raise FetchError(f"{type(error).__name__}: {error}") from error
