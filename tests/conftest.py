import os
import sys
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(REPO))
# Python workers of the local session import the package from the repository.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in [str(REPO), os.environ.get("PYTHONPATH", "")] if p)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from barforge.session import build_session, ensure_checkpoint_dir

    session = build_session("local[*]", "barforge-tests",
                            {"spark.sql.shuffle.partitions": "8",
                             "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def sorted_rows(df, *keys):
    rows = [r.asDict() for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((r[k] is not None, r[k]) for k in keys))
