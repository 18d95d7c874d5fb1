import pytest

from lendlake.session import SMALL_DATA_SETTINGS, build_session
from lendlake.warehouse import Warehouse
from tests.rough_data import write_empty_copy, write_dirty_copy
from tests.support import get_sample_data_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "lendlake-tests",
        "local[*]",
        {
            **SMALL_DATA_SETTINGS,
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={base_dir}",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), buckets=3)


@pytest.fixture(scope="session")
def sample():
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def rough(tmp_path_factory):
    return write_dirty_copy(
        get_sample_data_path("sf0.001"), tmp_path_factory.mktemp("rough")
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_empty_copy(
        get_sample_data_path("sf0.001"), tmp_path_factory.mktemp("empty")
    )
