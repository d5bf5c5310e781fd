"""Shared storage for checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to all executors.

    In local mode, this defaults to a temporary folder. On a cluster it must be configured explicitly,
    because a temporary folder would not be shared between nodes.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_folder:
        if urlparse(configured_folder).path.rstrip("/") not in (
            sc.getCheckpointDir() or ""
        ):
            sc.setCheckpointDir(configured_folder)
        return configured_folder.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="evenhand-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/evenhand/{prefix}-{uuid.uuid4().hex}"


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, which survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class SnapshotStore:
    """Versioned snapshots of an iterative job's state, stored in a dedicated folder. All must share one schema."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = new_folder(spark, prefix)
        self._paths: dict[int, str] = {}
        self._schema = StructType()

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write a snapshot in a single action and return a DataFrame that reads it back."""
        self._paths[version], self._schema = f"{self._folder}/{version}", df.schema
        df.write.parquet(self._paths[version])
        return self._spark.read.schema(self._schema).parquet(self._paths[version])

    def discard(self, version: int) -> None:
        """Delete a snapshot from this store. It must not be read afterwards."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(version))
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def read_all(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*self._paths.values())
