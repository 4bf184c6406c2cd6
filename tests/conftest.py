import pytest

from feedgauge.session import build_session
from tests.support import append_rows, get_sample_source_path, generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
        # Results must not depend on the session time zone; this one has a DST change in the data.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("feedgauge-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    return get_sample_source_path("sf0.01")


@pytest.fixture(scope="session")
def unruly(tmp_path_factory):
    return append_rows(tmp_path_factory.mktemp("unruly"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return append_rows(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "unruly", "empty"])
def source(request):
    """Parametrize a test over the sample, edge-case and empty sources."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def logs(tmp_path):
    """Provide a function that appends rows to a per-test source and returns its path."""
    return lambda **tables: append_rows(tmp_path / "source", **tables)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
