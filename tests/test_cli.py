"""Tests for the CLI commands, using small files of synthetic data."""

import pytest
from pyspark.sql.functions import substring_index

from examlake.cli import main
from examlake.sources import folders
from examlake.sources.warehouse import SETTINGS_PREFIX, get_isolated_database
from tests.odd_tables import post, build_zip_archive
from tests.support import assert_rows, settings


@pytest.fixture
def warehouse_url(spark, tmp_path):
    url = get_isolated_database(spark, f"{tmp_path}/warehouse").url
    with settings(spark, {f"{SETTINGS_PREFIX}url": url}):
        yield url


def test_school_exam(spark, tmp_path, warehouse_url):
    csv_text = "NU_ANO;NU_INSCRICAO;TP_ESTADO_CIVIL\n2019;1;4\n2019;1;4\n-3;2;1\n"
    (tmp_path / "MICRODADOS_1.csv").write_text(csv_text)
    main(["school-exam", f"{tmp_path}/MICRODADOS*.csv", f"{tmp_path}/lake"], spark)
    exam_df = spark.read.jdbc(warehouse_url, "tb_exam")
    assert_rows(exam_df.select("nu_inscricao", "nm_estado_civil"), [(1, "VIÚVA(O)")])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/lake/reconciliation"),
        [(2019, None, 2, 1, 1, 1, 1)],
    )


def test_download_then_cohort(spark, tmp_path, warehouse_url):
    csv_bytes = b"NU_IDADE;NT_GER;QE_I02\n21;51,9;A\n39;0,1;F\n40;50;A\n"
    (tmp_path / "exam.zip").write_bytes(
        build_zip_archive({"2019/3.DADOS/exam.txt": csv_bytes})
    )
    (tmp_path / "addresses.txt").write_text(f"{(tmp_path / 'exam.zip').as_uri()}\n\n")
    paths = [f"{tmp_path}/{name}" for name in ("addresses.txt", "landing", "report")]
    main(["download", *paths], spark)
    main(["cohort", f"{tmp_path}/landing", f"{tmp_path}/out", "--narrow"], spark)
    cohort_df = spark.read.jdbc(warehouse_url, "tratado").select(
        "cor", "idadecent", "idade2"
    )
    assert_rows(cohort_df, [("Branca", -9.0, 81.0), ("", 9.0, 81.0)])


def test_cohort_from_addresses_resumes_after_any_stage(
    spark, tmp_path, warehouse_url, monkeypatch
):
    def build_exam_zip(age: int) -> bytes:
        return build_zip_archive(
            {"2019/3.DADOS/exam.txt": f"NU_IDADE;NT_GER\n{age};51,9\n50;1\n".encode()}
        )

    archives = {
        "a": build_exam_zip(22),
        "b,copy": build_exam_zip(22),
        "c": build_exam_zip(28),
        "cut": build_exam_zip(30)[:40],
        "manual": build_zip_archive({"x": b""}),
    }
    for name, data in archives.items():
        (tmp_path / name).write_bytes(data)
    (tmp_path / "addresses.txt").write_text(
        "\n".join(f"{tmp_path}/{name}" for name in [*archives, "a", "gone"])
    )
    command = [
        "cohort-from-addresses",
        f"{tmp_path}/addresses.txt",
        f"{tmp_path}/out",
        "--run-id",
        "night",
    ]
    original_touch = folders.touch
    interrupted_paths = set()

    def fail_once_before_each_marker(session, path):
        if path not in interrupted_paths:
            interrupted_paths.add(path)
            raise InterruptedError
        original_touch(session, path)

    monkeypatch.setattr(folders, "touch", fail_once_before_each_marker)
    for _ in range(5):
        with pytest.raises(InterruptedError):
            main(command, spark)
    main(command, spark)
    name = substring_index("source_url", "/", -1)
    assert_rows(
        spark.read.jdbc(warehouse_url, "tratado").select(name, "idadecent"),
        zip(archives, [-2.0, -2.0, 4.0]),
    )
    expected_outcomes = zip(
        [*archives, "gone"],
        ["loaded", "loaded", "loaded", "unreadable", "without_data", "failed"],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/outcomes").select(name, "outcome"),
        expected_outcomes,
    )


def test_passengers(spark, tmp_path, caplog):
    (tmp_path / "list.csv").write_text(
        "Sex,Age\nmale,20\nmale,40\nfemale,36\nfemale,NA\n"
    )
    main(
        [
            "passengers",
            f"{tmp_path}/*.csv",
            "--sex",
            "male",
            "--json",
            f"{tmp_path}/json",
        ],
        spark,
    )
    assert "'mean_age': 30.0" in caplog.text and "'mean_age': 32.0" in caplog.text
    assert "female" not in caplog.text
    assert spark.read.json(f"{tmp_path}/json").count() == 4


def test_capture(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.json").write_text(
        "\n".join([post(1, "a C++ talk"), post(2, "C"), "{bad", ""])
    )
    (tmp_path / "in/2.json").write_text(post(3, "C++!"))
    for _ in range(2):
        main(
            [
                "capture",
                f"{tmp_path}/in",
                f"{tmp_path}/out",
                "--term",
                "c++",
                "--max-bytes",
                "9",
            ],
            spark,
        )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/messages/route=captured").select("post_id"),
        [(1,), (3,)],
    )
    assert len(list(tmp_path.glob("out/messages/route=captured/batch=*"))) == 2
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/messages/route=quarantine").select(
            "payload"
        ),
        [("{bad",)],
    )


def test_runs_table_job_by_name(spark, sample_dir, tmp_path):
    main(
        [
            "run",
            "university.publish.cohort_preview",
            sample_dir,
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path)).count() == 5


def test_warehouse_job_requires_jdbc_url(spark, tmp_path):
    with pytest.raises(SystemExit, match="url"):
        main(["school-exam", f"{tmp_path}/*.csv", str(tmp_path)], spark)
