import os
import tempfile

import pytest

from access_ledger.session import build_session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given, there is no default."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="access_ledger_tests")
    folder = tempfile.mkdtemp(prefix="run-tests-")
    session.conf.set("spark.accessledger.outputDir", folder)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    yield session
    session.stop()
