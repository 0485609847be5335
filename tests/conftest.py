import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark():
    from recondeck.session import local_session
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session(cores=4, shuffle_partitions=8, checkpoint_dir=ckpt)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
