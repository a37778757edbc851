import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ("plays", "rosters", "teams", "game_logs", "defense", "woba_constants",
          "team_franchise", "sim_schedules", "sim_results", "sim_standings", "sim_rank_changes")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from ballpark.session import build_session

    ckpt = tempfile.mkdtemp(prefix="ballpark-test-ckpt-")
    session = build_session("local[8]", app_name="ballpark-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_dir(), "odd")
