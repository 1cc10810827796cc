import os

import pytest
from hypothesis import HealthCheck, settings

from footreach.session import start_session
from tests import odd_tables
from tests.brute_force.world import World

# Disable Hypothesis timing checks: load from the Spark session makes them unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark():
    session = start_session(local_cores=min(os.cpu_count(), 8))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder():
    """Return the folder containing the sample tables at several scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_world(spark, tmp_path_factory):
    return World(
        odd_tables.write_tables(
            odd_tables.build_tables(), tmp_path_factory.mktemp("odd")
        )
    )


@pytest.fixture(scope="session")
def extreme_world(spark, tmp_path_factory):
    tables = odd_tables.build_tables(seed=2, extremes=True)
    return World(odd_tables.write_tables(tables, tmp_path_factory.mktemp("extreme")))


@pytest.fixture(scope="session")
def sample_world(data_folder):
    return World(f"{data_folder}/sf0.001")


@pytest.fixture(scope="session")
def empty_world(spark, tmp_path_factory):
    return World(odd_tables.write_tables({}, tmp_path_factory.mktemp("empty")))
