"""Directory listing and marker file helpers for any Hadoop file system configured in Spark."""

from pyspark.sql import SparkSession

# Entries that Spark leaves in the output directory of a completed or partial write.
_PART_FILE_GLOB = "part-[0-9]*-????????-????-????-????-????????????[-.]c[0-9]*"
_MARKER_GLOB = "{_SUCCESS,_temporary,.spark-staging-*}"


def _resolve_path(spark: SparkSession, path):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_flat_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory with no subdirectories."""
    if not path or not exists(spark, path):
        return False
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getDirectoryCount() == 1


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. This is atomic, as there is no content that could be partially written."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.create(hadoop_path, True).close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def require_safe_to_overwrite(spark: SparkSession, path: str, depth: int = 0) -> None:
    """Raise unless ``path`` is absent, empty or earlier Spark output, to prevent data loss from a typo.

    Searches for part files in up to ``max(depth, 2)`` levels of partition directories.
    """
    file_system, hadoop_path = _resolve_path(spark, path)
    output_globs = (
        _MARKER_GLOB,
        *("*=*/" * level + _PART_FILE_GLOB for level in range(max(depth, 2) + 1)),
    )
    if not file_system.exists(hadoop_path) or any(
        has_glob_match(spark, f"{path}/{glob}") for glob in output_globs
    ):
        return
    if file_system.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(
            f"{path} is not the output of an earlier run, and will not be replaced."
        )
