import os
from pathlib import Path

import pytest

from squallcast.session import get_session
from tests.samples import edge_case_tables, write_tables
from tests.support import override_min_heavy_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose any step that depends on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = get_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables())


@pytest.fixture(params=["whole", "cut"])
def either_way(request, spark):
    """Run a test twice: without skew handling, and with any key holding over 1/8 of the rows treated as skewed."""
    with override_min_heavy_rows(spark, 1 if request.param == "cut" else 10**9):
        yield
