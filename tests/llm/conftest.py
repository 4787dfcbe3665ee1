"""Dataset directories used to test every corpus query and pipeline stage."""

import pytest

from tests.llm.corpora import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def corpora(sample_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd corpus"), **make_edge_case_tables()
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty corpus")),
    }
