import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from transcripta.session import build_session

    s = build_session("local[4]", app_name="transcripta-tests", shuffle_partitions=8,
                      extra_conf={"spark.ui.showConsoleProgress": "false",
                                 # Tables cached by all tests, with their broadcasts, stay until the end.
                                 "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="transcripta-tests-"))
    yield s


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request, root):
    """Small tables, and the copy with nulls, repeats and repeated keys."""
    name = request.param
    path = f"{root}/{name}"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(root)}/{name}"
    if not os.path.isdir(path):
        pytest.skip(f"{name} tables not found")
    return path
