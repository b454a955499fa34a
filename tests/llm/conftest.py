import pytest

from storeloss.llm import jobs


@pytest.fixture(scope="session")
def documents(spark, supplied):
    """Return a mapping of document ID to text for the supplied dataset."""
    return dict(
        jobs.read(spark, supplied, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture
def without_broadcasts(configured):
    """Disable automatic broadcast joins so tests exercise the shuffle joins used at scale."""
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
