import os

import pytest

from quayside.operators import skew
from quayside.session import create_local_session
from quayside.sources.environment import Environment
from quayside.sources.tables import SCHEMAS
from tests.odd_data import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(str(tmp_path_factory.mktemp("spark")))
    # Results must not depend on the time zone. The edge-case data has timestamps in this zone's DST gap.
    session.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def environment(spark):
    return Environment.trial(spark)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-input code paths by lowering the size and hot-key thresholds and disabling broadcast joins."""
    for name, value in {
        "SMALL_INPUT_BYTES": 0,
        "TASK_BYTES": 0,
        "BROADCAST_ROWS": 0,
        "HOT_KEY_ROWS": 2,
    }.items():
        monkeypatch.setattr(skew, name, value)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
