import pytest

from tests import odd_tables
from tests.support import write_tables
from tillcast.schema import TABLE_SCHEMAS
from tillcast.session import BROADCAST_BYTES, TASK_ROWS, build_session


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("tillcast-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a Spark session with broadcasting disabled and a low per-task row limit."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, -1)
    session.conf.set(TASK_ROWS.key, 16)
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def either_spark(request):
    """Run a test with both the small-table and large-table execution strategies."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory):
    """Write edge-case tables with enough restaurants to train a model."""
    restaurants = odd_tables.restaurants(count=1500)
    tables = {
        "restaurants": restaurants,
        "planned_restaurants": odd_tables.planned_restaurants(),
    }
    return write_tables(tmp_path_factory.mktemp("learnable"), tables, files=3)


@pytest.fixture(scope="session")
def unusable_dir(tmp_path_factory):
    """Write edge-case tables in which every restaurant has a null feature (``x50``)."""
    restaurants = [row | {"x50": None} for row in odd_tables.restaurants(count=30)]
    tables = {
        "restaurants": restaurants,
        "planned_restaurants": odd_tables.planned_restaurants(),
    }
    return write_tables(tmp_path_factory.mktemp("unusable"), tables)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.build_all_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLE_SCHEMAS}
    )
