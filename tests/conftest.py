import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger.operators.joins import BROADCAST_BYTES_SETTING
from skyledger.operators.series import SLICE_ROWS_SETTING
from skyledger.session import build_session, overridden
from skyledger.sources.warehouse import Warehouse, scratch_namespace
from skyledger.streaming.medallion import Medallion
from tests import awkward_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large, fractional-hour UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Without Hadoop's native library, the default manager starts a process for every local rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    with pytest.MonkeyPatch.context() as patch:
        # The test data is tiny, so the optimising JIT compiler would cost more time than it saves.
        patch.setenv(
            "_JAVA_OPTIONS",
            "-Xmx4g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        )
        session = build_session("local[2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_fleet.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_fleet.tables(seed=1)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "tables"), scratch_namespace())


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing zone").mkdir()
    return tmp_path / "landing zone"


@pytest.fixture
def open_medallion(
    spark: SparkSession, landing: Path, tmp_path
) -> Callable[..., Medallion]:
    """Return a factory that simulates a process restart on each call: same directories, empty catalog namespace."""
    return lambda **options: Medallion(
        spark, str(landing), str(tmp_path / "out"), scratch_namespace(), **options
    )


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths: split keys into slices and use salted joins instead of broadcast joins."""
    settings = {
        SLICE_ROWS_SETTING: "30",
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        yield
