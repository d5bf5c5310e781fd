"""Consolidate the logs of concurrent training runs into a single history table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from evenhand.operators.history import SERIES_KEYS, filter_finite_errors
from evenhand.streaming.redelivery import deduplicate_stream
from evenhand.streaming.totals import StoredTotals


@dataclass(frozen=True)
class RunHistory:
    """A history table with one row per series and round, plus a running aggregate of each mixture's error."""

    spark: SparkSession
    folder: str

    @property
    def _rounds_path(self) -> str:
        return f"{self.folder}/history/table"

    @property
    def _current(self) -> StoredTotals:
        entry = F.struct("round_no", "round_error")
        aggregates = {
            "count": F.count("*"),
            "total": F.sum("round_error"),
            "first": F.min(entry),
            "last": F.max(entry),
        }
        return StoredTotals(
            self.spark, f"{self.folder}/current", SERIES_KEYS, aggregates
        )

    def merge(self, log_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends log rows with finite errors, dropping duplicates however late they arrive."""
        return (
            deduplicate_stream(filter_finite_errors(log_df), [*SERIES_KEYS, "round_no"])
            .writeStream.format("parquet")
            .option("path", self._rounds_path)
            .option("checkpointLocation", f"{self.folder}/history/checkpoint")
        )

    def summarize(self) -> DataStreamWriter:
        """Return a writer that incrementally aggregates the history table by series. Start it after ``merge``."""
        rounds_df = self.spark.readStream.schema(self.rounds().schema).parquet(
            self._rounds_path
        )
        return self._current.follow(rounds_df)

    def rounds(self) -> DataFrame:
        return self.spark.read.parquet(self._rounds_path)

    def current_errors(self) -> DataFrame:
        return self._current.read().select(
            *SERIES_KEYS,
            F.col("count").alias("rounds_counted"),
            F.col("last.round_no").alias("last_round"),
            F.col("first.round_error").alias("first_error"),
            F.col("last.round_error").alias("last_error"),
            (F.col("total") / F.col("count")).alias("mixture_error"),
        )
