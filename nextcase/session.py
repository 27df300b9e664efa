"""Spark session setup and the shared directory used for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from nextcase.sources.storage import Location

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHECKPOINT_DIR = "spark.checkpoint.dir"

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Parameter sweeps and micro-batches rebuild the same query plans; these two settings reduce that overhead.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "nextcase", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults, overridden by ``conf``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_CONF, **(conf or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB for the rest of the session, unless a limit is already configured.

    Spark's default suits narrow rows. With text or long vectors, every task would hold several copies of a
    64 MB batch off-heap.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 2**21)


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T], max_workers: int
) -> list[R]:
    """Run ``job`` on each item in a thread pool, since a single small job underutilizes the cluster.

    Every item is attempted before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap the job for each submission, because threads must not share one copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder that lasts as long as the program.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="nextcase-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/nextcase/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet directory, deleted when the application exits, and read it back.

    Prefer this to `cut_lineage` for data as large as the sales tables: Parquet is smaller and allows column pruning.
    """
    spark = df.sparkSession
    output_dir = new_work_folder(spark, "spool")
    df.write.parquet(output_dir)
    location = Location(spark, output_dir)
    location.files.deleteOnExit(location.path)
    return spark.read.schema(df.schema).parquet(output_dir)
