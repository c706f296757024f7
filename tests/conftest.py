import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from duebook.operators.spread import SMALL_GROUP_ROWS_CONF
from duebook.session import build_session
from duebook.sources import storage
from duebook.sources.warehouse import Warehouse
from tests.builders import StageBuilder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session in a time zone with daylight saving, which must not affect any result.

    Partition coalescing is disabled and the small-group threshold is minimal, so even a few rows
    span several tasks. Failed tasks are retried, as on a cluster.
    """
    session = build_session(
        "duebook-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Tests run many short jobs, for which the JVM's optimising JIT only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            SMALL_GROUP_ROWS_CONF: "1",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    """Path to the sample dataset, which has about 10,000 invoice rows."""
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stage(tmp_path: Path) -> StageBuilder:
    """An empty staging folder whose own name must not affect file pattern matching."""
    return StageBuilder(tmp_path / "ar_details_ stage+1")


@pytest.fixture
def make_unreadable(monkeypatch: pytest.MonkeyPatch) -> Callable[[Path], None]:
    """Return a function that marks a staged file as unreadable, failing any task that opens it."""
    unreadable_paths = set()
    original_open_file = storage.open_file

    def mock_open_file(filesystem, path, *args):
        if Path(path) in unreadable_paths:
            raise PermissionError(path)
        return original_open_file(filesystem, path, *args)

    monkeypatch.setattr(storage, "open_file", mock_open_file)
    return unreadable_paths.add


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """A factory that writes source tables and returns their folder; omitted tables are empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("source"), **rows)
