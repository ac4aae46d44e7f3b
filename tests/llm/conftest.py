import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_ROWS, build_arrow_table


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(build_arrow_table(EDGE_CASE_ROWS), tmp_dir / "documents.parquet")
    return str(tmp_dir)


@pytest.fixture(params=["sample_dir", "odd_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
