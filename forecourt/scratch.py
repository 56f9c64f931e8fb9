"""Store intermediate results in the shared directory set by ``spark.checkpoint.dir``.

Nothing is stored on executors, so results survive executor loss.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import session_settings
from forecourt.sources.files import get_hadoop_fs_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, initialising it if needed."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not base_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(base_dir or _create_local_temp_dir(spark))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage, preserving partitions and their row order."""
    get_app_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``df`` to Parquet. Use this for iterative self-joins.

    A regular checkpoint inherits its plan's size estimate, which every self-join squares; after a
    dozen iterations the planner stalls multiplying huge numbers. Parquet files report their actual
    size. Upstream shuffle files are cleaned up immediately, so they do not accumulate across steps.
    """
    location = create_scratch_dir(df.sparkSession, "table") + "/rows"
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory on shared storage that is deleted when the application exits."""
    location = f"{get_app_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = get_hadoop_fs_and_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


def _create_local_temp_dir(spark: SparkSession) -> str:
    """Create a local temporary directory that is deleted when the application exits."""
    location = "file:" + tempfile.mkdtemp(prefix="forecourt-")
    file_system, path = get_hadoop_fs_and_path(spark, location)
    file_system.deleteOnExit(path)
    return location
