import os
from pathlib import Path

import pytest

from nextcase import limits
from nextcase.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import override_settings

# Test jobs are too short to benefit from the optimizing JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "nextcase-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            # Use a non-UTC zone to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


def sample_folder(name: str) -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(sample_folder("sf0.001"))


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Sample tables with enough stores to train a meaningful model."""
    return str(sample_folder("sf0.01"))


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """Sample tables with nulls, duplicate rows and duplicate keys. Skips the test if they are unavailable."""
    if not sample_folder("odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return str(sample_folder("odd"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def tiny_tiles(spark):
    """Lower the tile limits so that even a few stores and products span several tiles, as they do at scale."""
    with override_settings(
        spark,
        {limits.TILE_STORES: 8, limits.TILE_PRODUCTS: 6, limits.TILE_RATINGS: 2000},
    ):
        yield


@pytest.fixture
def no_broadcast(spark):
    """Force every size-checked join to use its non-broadcast strategy for large tables."""
    with override_settings(
        spark, {limits.BROADCAST_BYTES: -1, limits.ROWS_PER_KEY: 10}
    ):
        yield
