import os
import tempfile

import pytest

from presence.session import local_session


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="presence-warehouse-")
    session = local_session(cores="*", shuffle_partitions=8, app_name="presence-tests",
                            extra_conf={"spark.sql.warehouse.dir": warehouse})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="presence-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.compare import duck_connection
    return duck_connection(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    from tests.compare import duck_connection
    return duck_connection(odd)
