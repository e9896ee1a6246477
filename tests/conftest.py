import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from coppice.session import build_session
    scratch = tempfile.mkdtemp(prefix="coppice-test-")
    session = build_session(
        master="local[8]", app_name="coppice-tests", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "8g",
                    "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                    "spark.checkpoint.dir": f"{scratch}/checkpoints"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_root() / "odd"
    if not path.exists():
        path = data_root() / "sf0.001"
    return str(path)


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="coppice-run-")
