"""Streaming audits of scored rows per ``model_id``, deduplicated by ``prediction_id``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from evenhand.functions.losses import (
    FALSE_NEGATIVE_LOSS,
    FALSE_POSITIVE_LOSS,
    ZERO_ONE_LOSS,
    Loss,
)
from evenhand.operators.audit import loss_aggregates, with_mean_losses, find_worst_group
from evenhand.operators.groups import GROUP_KEYS, explode_groups
from evenhand.streaming.redelivery import deduplicate_stream
from evenhand.streaming.totals import StoredTotals


def _deduplicate_predictions(
    scored_df: DataFrame, *extra_cols: str | Column
) -> DataFrame:
    projected_df = scored_df.select(
        "prediction_id", "model_id", "label", "prediction", "probability", *extra_cols
    )
    return deduplicate_stream(projected_df, ["prediction_id"])


@dataclass(frozen=True)
class GroupAudit:
    """Tracks error metrics per model and group."""

    spark: SparkSession
    folder: str
    group_types: Sequence[str]
    losses: Sequence[Loss] = (ZERO_ONE_LOSS, FALSE_POSITIVE_LOSS, FALSE_NEGATIVE_LOSS)

    @property
    def _table(self) -> StoredTotals:
        return StoredTotals(
            self.spark,
            self.folder,
            ["model_id", *GROUP_KEYS],
            loss_aggregates(self.losses, F.sum),
        )

    def follow(self, scored_df: DataFrame) -> DataStreamWriter:
        exploded_df = explode_groups(
            _deduplicate_predictions(scored_df, *self.group_types), self.group_types
        )
        return self._table.follow(exploded_df)

    def read(self) -> DataFrame:
        return with_mean_losses(self._table.read(), self.losses)


@dataclass(frozen=True)
class DailyWorstGroup:
    """Tracks each model's highest-loss group per ``scored_at`` date. Late rows update their event date's result."""

    spark: SparkSession
    folder: str
    group_type: str
    loss: Loss = ZERO_ONE_LOSS

    @property
    def _table(self) -> StoredTotals:
        keys = ["model_id", "scored_day", self.group_type]
        return StoredTotals(
            self.spark, self.folder, keys, loss_aggregates([self.loss], F.sum)
        )

    def follow(self, scored_df: DataFrame) -> DataStreamWriter:
        scored_day = F.to_date("scored_at").alias("scored_day")
        deduplicated_df = _deduplicate_predictions(
            scored_df.dropna(subset=[self.group_type]), self.group_type, scored_day
        )
        return self._table.follow(deduplicated_df)

    def read(self) -> DataFrame:
        errors_df = with_mean_losses(self._table.read(), [self.loss])
        return find_worst_group(
            errors_df, ["model_id", "scored_day"], self.group_type, self.loss
        )
