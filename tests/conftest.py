import os
import tempfile

import pytest

from tributary.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tributary-tests-")
    session = build_session("tributary-tests", "local[4]", 8,
                            extra={"spark.checkpoint.dir": os.path.join(work, "checkpoints"),
                                   "spark.sql.warehouse.dir": os.path.join(work, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tributary-test-")
