"""Helpers for staging intermediate tables and loading the tokenizer files sent to Python workers."""

import os

from pyspark.sql import DataFrame, SparkSession

from nextcase.limits import BROADCAST_BYTES
from nextcase.session import session_settings, materialize_to_parquet
from nextcase.sources.storage import Location


def stage_to_storage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and clean up its shuffle files."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize_to_parquet(df)


def get_tokenizer_path(filename: str) -> str:
    """Return the path of ``filename`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return f"{tokenizer_dir.rstrip('/')}/{filename}"


def read_vocabulary_file(spark: SparkSession, path: str) -> str:
    """Read a text file from a local path or URI. The file must be small enough to broadcast."""
    file = Location(spark, path if ":/" in path else f"file://{os.path.abspath(path)}")
    size = file.files.getFileStatus(file.path).getLen()
    limit = max(BROADCAST_BYTES.of(spark), BROADCAST_BYTES.default)
    if size > limit:
        raise ValueError(
            f"{path} has {size} bytes; raise {BROADCAST_BYTES.key} to send it to the executors"
        )
    return file.read_text()
