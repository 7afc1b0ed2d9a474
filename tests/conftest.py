import os
from functools import cache, partial

import hypothesis
import pytest

from gleanery.session import local_session, settings
from gleanery.sources.tables import read_table
from gleanery.stores import RunLog
from gleanery.workspace import MAX_GROUP_ROWS_CONF_KEY
from tests import awkward
from tests.builders import write_data_dir

# End-to-end query tests run against each of these datasets. Names without a builder resolve to
# directories under TEST_DATA_DIR, so TEST_DATA_SETS=sf0.1 runs them at a larger scale factor.
DATA_SETS = os.environ.get("TEST_DATA_SETS", "awkward,empty,sf0.01").split(",")
DATA_SET_BUILDERS = {"awkward": awkward.tables, "empty": dict}

# Each example triggers a Spark job, so use few examples and batch many cases into each.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_set(tmp_path_factory):
    """Return a function that resolves a dataset name to its directory."""

    @cache
    def get_data_dir(name):
        if name in DATA_SET_BUILDERS:
            return write_data_dir(
                tmp_path_factory.mktemp(name), **DATA_SET_BUILDERS[name]()
            )
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
            )
        return f"{os.environ['TEST_DATA_DIR']}/{name}"

    return get_data_dir


@pytest.fixture(scope="session", params=DATA_SETS)
def sample_dir(request, data_set):
    return data_set(request.param)


@pytest.fixture(scope="session")
def awkward_table(spark, data_set):
    """Return a function that reads a table by name from the "awkward" edge-case dataset."""
    return partial(read_table, spark, data_set("awkward"))


@pytest.fixture
def log(spark, tmp_path):
    return RunLog(spark, tmp_path / "log")


@pytest.fixture
def tiny_groups(spark):
    """Lower the oversized-group threshold to two rows and disable AQE partition coalescing."""
    overrides = {
        MAX_GROUP_ROWS_CONF_KEY: 2,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, overrides):
        yield
