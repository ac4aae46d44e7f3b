"""Tests that writers overwrite previous output but never unrelated files."""

import pytest

from examlake.sources.exports import write_csv, write_json_lines
from examlake.sources.lake import replace_partitions, write_zone

pytestmark = pytest.mark.parametrize("write", [write_zone, write_csv, write_json_lines])


def test_refuses_to_overwrite_unrelated_files_or_their_directories(
    spark, tmp_path, write
):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep")
    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert notes.read_text() == "keep"


def test_overwrites_empty_partial_and_complete_outputs(spark, tmp_path, write):
    (tmp_path / "empty").mkdir()
    (tmp_path / "stopped/_temporary").mkdir(parents=True)
    for name in ("empty", "stopped", "stopped"):
        write(spark.range(1, numPartitions=1), str(tmp_path / name))
        assert len(list(tmp_path.glob(f"{name}/part-*"))) == 1


@pytest.mark.parametrize("name", ["list.csv?v=2", "part-1.txt", "year=2019/thesis.txt"])
def test_refuses_to_overwrite_files_that_only_resemble_output(
    spark, tmp_path, write, name
):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("keep")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path))


def test_overwrites_zone_written_by_replace_partitions(spark, tmp_path, write):
    replace_partitions(
        spark.sql("SELECT 2019 AS year, 1 AS x"), str(tmp_path), ["year"]
    )
    write(spark.range(1), str(tmp_path))
    assert not (tmp_path / "year=2019").exists()
