"""Executor-side file I/O for operations that Spark's readers and writers do not support."""

import posixpath
import re
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import islice
from typing import BinaryIO

from pyarrow import NativeFile
from pyarrow import fs as arrow_fs

from examlake.shipping import register_module_by_value

register_module_by_value(__name__)

CHUNK_BYTES = 1024 * 1024
_UNSAFE_CHARS_PATTERN = r"[^A-Za-z0-9._-]"
_MAX_NAME_LENGTH = 180
_MAX_DEPTH = 12
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache = {}


def _resolve_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, authority, uri_path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", path, re.S
    ).groups()
    if scheme in (None, "file"):
        return arrow_fs.LocalFileSystem(), uri_path
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = arrow_fs.FileSystem.from_uri(root_uri)
    file_system, base_path = _filesystem_cache[root_uri]
    return file_system, base_path.rstrip("/") + uri_path


def open_file(path: str) -> NativeFile:
    file_system, resolved_path = _resolve_path(path)
    return file_system.open_input_file(resolved_path)


def iter_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    while chunk := stream.read(chunk_bytes):
        yield chunk


def write_file(path: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically via a temporary file, even if two task attempts write it concurrently."""
    file_system, resolved_path = _resolve_path(path)
    parent_dir = posixpath.dirname(resolved_path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    try:
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        file_system.move(temp_path, resolved_path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def read_first_line(path: str) -> bytes:
    """Read a file's first line as Spark's line readers do: decompressed, without BOM or line ending."""
    file_system, resolved_path = _resolve_path(path)
    line = bytearray()
    with file_system.open_input_stream(resolved_path, compression="detect") as stream:
        for chunk in iter_chunks(stream, 16 * 1024):
            head, newline, _ = chunk.partition(b"\n")
            line += head
            if newline:
                break
    return bytes(line).removeprefix(BOM_UTF8).removesuffix(b"\r")


def iter_body_blocks(data: bytes, block_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield the lines after the header in blocks of about ``block_bytes``, each with its first line number."""
    start = data.find(b"\n") + 1 or len(data)
    line_no = 2
    while start < len(data):
        end = data.find(b"\n", start + block_bytes) + 1 or len(data)
        yield line_no, data[start:end]
        start, line_no = end, line_no + data.count(b"\n", start, end)


def sanitise_directory_path(path: str) -> str:
    """Return the directory part of an untrusted ``path`` as a relative path, preventing path traversal."""
    names = (
        re.sub(_UNSAFE_CHARS_PATTERN, "_", name)[:_MAX_NAME_LENGTH]
        for name in path.split("/")[:-1]
    )
    return "".join(f"{name}/" for name in islice(names, _MAX_DEPTH) if name.strip("."))


def sanitise_file_name(name: str, unique_id: object) -> str:
    """Sanitise an untrusted file name and insert ``unique_id``: ``a/b.csv`` with ID 7 becomes ``a_b.7.csv``.

    The result cannot escape its directory, is not treated as hidden by Spark, and keeps its prefix
    and extension so that glob patterns still match.
    """
    stem, extension = posixpath.splitext(re.sub(_UNSAFE_CHARS_PATTERN, "_", name))
    if not stem[:1].isalnum():
        stem = f"file{stem}"
    return f"{stem[:_MAX_NAME_LENGTH]}.{unique_id}{extension[:16]}"
