"""Tests for delimited file readers, downloads, exports and data lake zones."""

import csv
import gzip
import hashlib
import io
import json
import urllib.request
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from examlake import workspace
from examlake.sources import exports, folders, lake, merge_table
from examlake.sources.delimited import Dialect, Field, FileSet, FileTable
from examlake.sources.landing import download, fetch
from examlake.sources.merge_table import MergeTable
from examlake.sources.task_files import sanitise_file_name
from tests.support import assert_rows, get_physical_plan, settings

FIELDS = [Field("n", "int", "N"), Field("text", "string", "Text")]


@pytest.mark.parametrize("skip_repeated_headers", [True, False])
def test_large_file_is_split_across_partitions(spark, tmp_path, skip_repeated_headers):
    expected = [(n, f"São {n}") for n in range(5000)]
    lines = ["Text;N", *(f"{text};{n}" for n, text in expected)]
    (tmp_path / "large 100%.csv").write_bytes("\r\n".join(lines).encode("latin-1"))
    dialect = Dialect(";", "ISO-8859-1", skip_repeated_headers=skip_repeated_headers)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        df = FileSet(spark, str(tmp_path), dialect).read(FIELDS)
        assert_rows(df, expected)
        assert df.select(spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize("block_bytes", [0, 7, 1000])
def test_line_numbers_continue_across_blocks(spark, block_bytes):
    files = [
        (1, b"N,Text\r\n1,a\r\n\r\n\n2,a much longer line\n3,c"),
        (2, b"N"),
        (3, b""),
        (4, None),
    ]
    table = FileTable(
        spark.createDataFrame(files, "id int, data binary"),
        "data",
        Dialect(),
        block_bytes,
    )
    expected = [(1, 2, 1, "a"), (1, 5, 2, "a much longer line"), (1, 6, 3, "c")]
    assert_rows(table.read(FIELDS, keep=["id", "line_no"]), expected)


def test_schema_is_inferred_across_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,"b.c",d\n1,1,\n', encoding="utf-8-sig")
    (tmp_path / "b.csv").write_text("a,b.c,e\n3000000000,2.5,7\n")
    df = FileSet(spark, f"{tmp_path}/*.csv", Dialect()).read()
    assert df.dtypes == [
        ("a", "bigint"),
        ("b.c", "double"),
        ("d", "string"),
        ("e", "int"),
    ]
    assert_rows(df, [(1, 1.0, None, None), (3_000_000_000, 2.5, None, 7)])


@pytest.mark.parametrize("skip_repeated_headers", [True, False])
def test_reads_bom_and_gzip_files_with_arbitrary_column_names(
    spark, tmp_path, skip_repeated_headers
):
    text = "line,header,names,fault\n1,2,3,4\n"
    (tmp_path / "a.csv").write_text(text, encoding="utf-8-sig")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(text.encode()))
    df = FileSet(
        spark, str(tmp_path), Dialect(skip_repeated_headers=skip_repeated_headers)
    ).read()
    assert df.columns == ["line", "header", "names", "fault"]
    assert_rows(df, [(1, 2, 3, 4)] * 2)


def test_invalid_utf8_bytes_are_replaced(spark, tmp_path):
    # The invalid byte is synthetic test data.
    (tmp_path / "a.csv").write_bytes(b"N,Text\n1,a\xffb\n")
    files = FileSet(spark, str(tmp_path), Dialect(skip_repeated_headers=True))
    assert_rows(files.read(FIELDS), [(1, "a\N{REPLACEMENT CHARACTER}b")])


def test_preserves_special_characters_and_counts_skipped_lines(spark, tmp_path):
    texts = ["a\uffffb", "\uffff", "\x00é😀", " \x85 "]
    lines = [f"{text},{n}" for n, text in enumerate(texts)]
    (tmp_path / "a.csv").write_text(
        "\n".join(["Text,N", *lines, "short", "", "too,many,fields"])
    )
    files = FileSet(spark, str(tmp_path), Dialect())
    assert_rows(files.read(FIELDS), enumerate(texts))
    assert files.count_skipped() == {"field_count": 2}


def test_both_readers_strip_bom_and_decode_once(spark, tmp_path):
    data = b"\xef\xbb\xbfN;Text\n1;S\xe3o\n"
    dialect = Dialect(";", "ISO-8859-1", skip_repeated_headers=True)
    (tmp_path / "a.csv").write_bytes(data)
    file_set_df = FileSet(spark, str(tmp_path), dialect).read(FIELDS)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert get_physical_plan(file_set_df).count("ISO-8859-1") == 1
    assert_rows(file_set_df, [(1, "São")])
    assert_rows(
        FileTable(
            spark.createDataFrame([(data,)], "data binary"), "data", dialect
        ).read(FIELDS),
        [(1, "São")],
    )


@pytest.mark.parametrize(
    "name", ["../../up.csv", "_hidden.csv", ".csv", "a:b*?.csv", "x" * 999, ""]
)
def test_sanitised_file_names_are_safe_and_unique(name):
    safe_name = sanitise_file_name(name, 7)
    assert (
        safe_name[0].isalnum()
        and "/" not in safe_name
        and ":" not in safe_name
        and len(safe_name) < 255
    )
    assert safe_name != sanitise_file_name(name, 8)


def test_download_continues_after_failures_and_is_idempotent(spark, tmp_path):
    contents = {"one/a.zip": b"first", "two/a.zip": b"", "gone/a.zip": None}
    expected = []
    for name, data in contents.items():
        source = tmp_path / name
        if data is None:
            expected.append((source.as_uri(), "failed", None, None))
            continue
        source.parent.mkdir()
        source.write_bytes(data)
        expected.append(
            (source.as_uri(), "landed", len(data), hashlib.sha256(data).hexdigest())
        )
    urls_df = spark.createDataFrame(
        [row[:1] for row in expected] * 2, "source_url string"
    )
    for _ in range(2):
        report_df = download(urls_df, str(tmp_path / "landing"))
        assert_rows(report_df.drop("landed_path", "error"), expected)
        assert len(list((tmp_path / "landing").iterdir())) == 2


class FakeResponse(io.BytesIO):
    """Fake HTTP response whose body is ``length`` bytes shorter than its Content-Length."""

    def __init__(self, body: bytes, length: int):
        super().__init__(body)
        self.length = length


@pytest.mark.parametrize(
    "n_cut, status, files", [(1, "landed", [b"whole"]), (2, "failed", [])]
)
def test_truncated_download_is_retried_once_and_leaves_no_partial_file(
    monkeypatch, tmp_path, n_cut, status, files
):
    responses = iter(
        [*(FakeResponse(b"wh", 3) for _ in range(n_cut)), FakeResponse(b"whole", 0)]
    )
    monkeypatch.setattr(urllib.request, "urlopen", lambda *_, **__: next(responses))
    url = "https://host.example/a.zip"
    assert (
        fetch(url, url, str(tmp_path), attempts=2, timeout_seconds=1)["status"]
        == status
    )
    assert [path.read_bytes() for path in tmp_path.iterdir()] == files


def read_part_files(output_dir: Path) -> str:
    return "".join(path.read_text() for path in sorted(output_dir.glob("part-*")))


def test_exports_distinguish_empty_strings_whitespace_and_nulls(spark, tmp_path):
    df = spark.sql(
        """SELECT '' AS a, ' ' AS b, string(NULL) AS c, 'x,"y"' AS d, 1.5D AS e"""
    )
    exports.write_csv(df, str(tmp_path / "csv"))
    assert read_part_files(tmp_path / "csv") == 'a,b,c,d,e\n"", ,,"x,""y""",1.5\n'
    exports.write_json_lines(df, str(tmp_path / "json"))
    assert json.loads(read_part_files(tmp_path / "json")) == df.first().asDict()


def test_preview_is_keyed_by_column_then_row(spark):
    df = spark.range(9, 0, -1).selectExpr("id", "nullif(id * 10, 20) AS x")
    preview = exports.preview_json(df, ["id"], key="id", n_rows=2)
    assert json.loads(preview) == {"x": {"1": 10, "2": None}}


def test_replace_partitions_rejects_non_zone_directory(spark, tmp_path):
    unrelated_file = tmp_path / "year=2019/thesis.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError):
        lake.replace_partitions(
            spark.sql("SELECT 2019 AS year, 1 AS x"), str(tmp_path), ["year"]
        )
    assert unrelated_file.read_text() == "keep"


def test_deeply_nested_partitions_can_be_replaced(spark, tmp_path):
    partition_cols = ["year", "month", "day", "hour"]
    for x in (1, 2):
        lake.replace_partitions(
            spark.sql(f"SELECT {x}, 2019, 5, 6, 7").toDF("x", *partition_cols),
            str(tmp_path),
            partition_cols,
        )
    assert_rows(lake.read_zone(spark, str(tmp_path)), [(2, 2019, 5, 6, 7)])


def test_zones_support_full_and_partition_overwrite(spark, tmp_path):
    path, schema = str(tmp_path), "year int, x int"
    lake.write_zone(spark.createDataFrame([(1, 1), (2, 2)], schema), path, ["year"])
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("year=1/*")
    }
    lake.replace_partitions(spark.createDataFrame([(2, 20)], schema), path, ["year"])
    lake.replace_partitions(spark.createDataFrame([], schema), path, ["year"])
    assert_rows(lake.read_zone(spark, path, schema), [(1, 1), (2, 20)])
    assert {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("year=1/*")
    } == original_mtimes
    assert_rows(lake.read_partitions(spark, path, "year", [2, 3], schema), [(2, 20)])
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert_rows(
            lake.write_and_read_zone(
                spark.createDataFrame([(3, 3)], schema), path, ["year"]
            ),
            [(3, 3)],
        )


def make_max_per_key_table(spark, path) -> MergeTable:
    return MergeTable(
        spark,
        str(path),
        "k int, v int",
        lambda df: df.groupBy("k").agg(F.max("v").alias("v")),
    )


def test_merge_table_compacts_folders(spark, tmp_path):
    table = make_max_per_key_table(spark, tmp_path)
    assert_rows(table.read(), [])
    for value in range(7):
        table.merge(spark.sql(f"SELECT {value % 3} AS k, {value} AS v"))
    assert_rows(table.read(), [(0, 6), (1, 4), (2, 5)])
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3
    assert len(table.superseded_folders()) == 4


def test_merge_does_not_rewrite_fully_compacted_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge_table, "MAX_FOLDED", 2)
    table = make_max_per_key_table(spark, tmp_path)
    for value in range(4):
        table.merge(spark.sql(f"SELECT {value % 3} AS k, {value} AS v"))
    assert_rows(table.read(), [(0, 3), (1, 1), (2, 2)])
    assert_rows(spark.read.parquet(f"{tmp_path}/*-00000004"), [(0, 3), (2, 2)])


def test_uncommitted_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = make_max_per_key_table(spark, tmp_path)
    table.merge(spark.sql("SELECT 1 AS k, 1 AS v"))
    with monkeypatch.context() as patch:
        patch.setattr(folders, "touch", lambda *_: None)
        table.merge(spark.sql("SELECT 1 AS k, 9 AS v"))
    assert_rows(table.read(), [(1, 1)])
    table.merge(spark.sql("SELECT 1 AS k, 2 AS v"))
    assert_rows(table.read(), [(1, 2)])


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    """Mock a cluster session, since a running session's checkpoint directory and master cannot be changed."""
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(conf=conf, sparkContext=context)


def test_working_folders_use_configured_checkpoint_dir():
    session = mock_cluster_session({workspace.CHECKPOINT_SETTING: "hdfs:///shared"})
    assert workspace.new_folder(session, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_checkpoint_root(mock_cluster_session({}))
