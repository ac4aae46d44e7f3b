from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from examlake.session import build_session
from examlake.workspace import BROADCAST_LIMIT_SETTING, CHECKPOINT_SETTING
from tests.odd_tables import generate_edge_case_rows, type_catalog, write_tables
from tests.support import settings, get_test_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Code generation and class loading dominate the runtime of thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "tables"),
            # Use a non-UTC time zone with daylight saving to verify that results do not depend on it.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "shared"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {"type_catalog": type_catalog()}
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-data code paths by disabling broadcast joins and partition coalescing."""
    overrides = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
