import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tallyhouse.functions.clock import CLOCK_ENV_VAR
from tallyhouse.session import build_session
from tests.company import COMPANY_TABLES
from tests.lines import LOAD_TIME
from tests.odd_tables import generate_edge_case_tables
from tests.support import as_if_large, make_tables, write_tables

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.log.level": "ERROR",
            # Use a time zone with daylight saving time to catch time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )


@pytest.fixture(scope="session", autouse=True)
def replayed_clock():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(CLOCK_ENV_VAR, str(LOAD_TIME))
        yield


@pytest.fixture
def spread_out(spark):
    with as_if_large(spark):
        yield


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def company(spark):
    return make_tables(spark, **COMPANY_TABLES)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "store")
