import pytest

from boroscope.sources.tables import read_table
from tests.rows import collect_sorted_tuples


@pytest.fixture(scope="session")
def sample_corpus(spark, sample_tables):
    """Return a sample data directory and its document texts keyed by ``doc_id``."""
    data_dir = sample_tables("sf0.01")
    return data_dir, dict(
        collect_sorted_tuples(
            read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
