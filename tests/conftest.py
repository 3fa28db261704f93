import os
from pathlib import Path

import pytest

from slicepost.session import get_session
from slicepost.settings import STREAM_BUCKETS
from slicepost.sources.storage import Folder
from tests import samples
from tests.support import LARGE_SCALE_CONF, configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[8, 2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            STREAM_BUCKETS.key: "4",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["as small data", "as large data"])
def at_any_size(request, spark):
    """Run a test twice: with the default config, and with every size threshold exceeded."""
    with configured(
        spark, LARGE_SCALE_CONF if request.param == "as large data" else {}
    ):
        yield


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def generated_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(generated_tables):
    return str(generated_tables / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(generated_tables):
    return str(generated_tables / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), samples.odd_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(samples.TABLES, ())
    )


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes rows by table name and creates the other tables empty."""

    def write(**rows_by_name):
        rows_by_table = {
            table: rows_by_name.pop(table.name, ()) for table in samples.TABLES
        }
        assert not rows_by_name, f"No such tables: {list(rows_by_name)}"
        return write_tables(tmp_path / "tables", rows_by_table)

    return write
