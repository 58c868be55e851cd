import pytest

from ledgerkit.llm.corpus import read_table
from ledgerkit.session import local_frame
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    """Load the documents and labels from the test dataset."""
    return read_table(spark, data_dir, "documents"), read_table(
        spark, data_dir, "labels"
    )


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Build edge-case documents keyed by index, plus a duplicate last row and an all-null row."""
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    duplicate_df = docs_df.filter(f"doc_id = {len(EDGE_CASE_TEXTS) - 1}")
    return docs_df.union(duplicate_df).union(
        local_frame(spark, [(None,) * 5], docs_df.schema.toDDL())
    )
