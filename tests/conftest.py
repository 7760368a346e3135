import os
import tempfile
from pathlib import Path

import pytest

from starhouse.session import build_session

DATA = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = build_session("local[4]", **{
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": f"{scratch}/checkpoint",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(DATA / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(DATA / "odd")
