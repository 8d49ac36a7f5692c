import os
from pathlib import Path

import pytest

from moundwork.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.log.level": "ERROR",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow two attempts per task to mimic task retries on a cluster.
    session = build_session("local[*,2]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Parametrize over the standard dataset and, if available, a copy with extra nulls and duplicates."""
    path = data_root / request.param
    if request.param == "odd" and not path.is_dir():
        pytest.skip("There is no copy of the tables with extra nulls and repeats.")
    return str(path)


@pytest.fixture(scope="class")
def selected_names(request) -> list[str]:
    """Return the `name` parameter values of the class's tests that are selected for this run."""
    return sorted(
        {
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is request.cls
        }
    )
