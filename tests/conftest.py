import pytest

from lakeferry.operators.ordered import MIN_SLICE_ROWS
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.parquet_lake import ParquetLake
from tests.support import data_dir, create_local_session, setting


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="folder of TEST_DATA_DIR for the queries"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def tables(request):
    return data_dir(request.config.getoption("--tables"))


@pytest.fixture
def lake(spark, tmp_path):
    return ParquetLake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that keys with only a few rows are treated as hot keys."""
    with setting(spark, MIN_SLICE_ROWS, "4"):
        yield


@pytest.fixture
def zone_with_summer_time(spark):
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        yield
