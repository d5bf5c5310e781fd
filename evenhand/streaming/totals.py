"""Keyed streaming aggregations backed by the state store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from evenhand.functions.columns import columns


@dataclass(frozen=True)
class StoredTotals:
    """Exposes the state of a streaming aggregation as a table with one row per key.

    Spark upserts the keys changed by each micro-batch, commits them with the batch's offsets, and serves the last
    committed state as a table. The state holds raw aggregation buffers, so each of the ``totals`` must be a plain
    count, sum, min or max.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    totals: Mapping[str, Column]

    def follow(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that incrementally aggregates the stream by key."""
        return (
            stream_df.groupBy(*columns(self.keys))
            .agg(*[aggregate.alias(name) for name, aggregate in self.totals.items()])
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._log_changes)
        )

    def read(self) -> DataFrame:
        """Read the keys and their aggregates as of the last committed micro-batch."""
        state_df = self.spark.read.format("statestore").load(
            f"{self.folder}/checkpoint"
        )
        # Buffer fields are named after their aggregate functions, so they must be matched by position.
        buffer_fields = zip(self.totals, state_df.schema["value"].dataType, strict=True)
        value_schema = StructType(
            [StructField(name, field.dataType) for name, field in buffer_fields]
        )
        return state_df.withColumn("value", F.col("value").cast(value_schema)).select(
            "key.*", "value.*"
        )

    def changes(self) -> DataFrame:
        """Read the changelog of upserted rows with their ``batch_id``, stored as Parquet for downstream consumers.

        Writes are at-least-once: replaying a batch after a failure duplicates its rows.
        """
        return self.spark.read.parquet(f"{self.folder}/changes")

    def _log_changes(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(
            f"{self.folder}/changes", "append"
        )
