import os
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from rivulet.session import build_session
    session = build_session(master="local[4]", app_name="rivulet-tests", shuffle_partitions=8,
                            conf={"spark.driver.memory": "6g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.support import sf_dir
    return sf_dir("sf0.01")
