"""Helpers for starting streaming queries."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from evenhand.plans.workspace import is_single_machine

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _default_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Use RocksDB on a cluster, where state outgrows the heap. Locally, avoid the overhead of 200 state partitions."""
    if is_single_machine(spark):
        return {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    return {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def start(spark: SparkSession, job: DataStreamWriter, **trigger: Any) -> StreamingQuery:
    """Start a streaming query, applying state store defaults for any config the session has not set."""
    defaults = {
        name: value
        for name, value in _default_state_store_config(spark).items()
        if spark.conf.get(name, None) is None
    }
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        return job.trigger(**trigger).start()
    finally:
        # The query copies the session config on start, so the defaults are safe to unset.
        for name in defaults:
            spark.conf.unset(name)


def run_available_now(spark: SparkSession, job: DataStreamWriter) -> None:
    """Process all currently available input, then stop."""
    start(spark, job, availableNow=True).awaitTermination()
