import tempfile

import pytest

from eventfold.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "eventfold-tests", {"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventfold-tests-"))
    yield session
