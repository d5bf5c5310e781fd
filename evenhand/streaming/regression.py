"""Incremental retraining of a regression mixture, without rescanning earlier rows.

The state holds one matrix factor per combination of groups and category levels. Levels are stored as
grouping keys rather than one-hot encoded, so a previously unseen level needs no state migration.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from evenhand.functions.columns import column, columns
from evenhand.operators.encoding import Encoding, get_categorical_columns, fit_encoding
from evenhand.operators.factors import reduce_to_factors, explode_factors
from evenhand.operators.prepare import DatasetSpec, encode_rows, filter_valid_rows
from evenhand.operators.splits import TRAIN
from evenhand.sources.versions import VersionedOutput
from evenhand.training.result import Result
from evenhand.training.settings import RunSettings
from evenhand.training.store import ResultStore
from evenhand.training.trainer import train


@dataclass(frozen=True)
class StreamingRegression:
    """Retrains with ``settings`` on all data seen so far, replacing the stored result after each micro-batch."""

    spark: SparkSession
    folder: str
    spec: DatasetSpec
    settings: RunSettings

    def __post_init__(self) -> None:
        if self.settings.learner.is_classifier or self.settings.test_size:
            raise ValueError(
                "Only a regression without a holdout can be refreshed from condensed rows."
            )

    def follow(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = filter_valid_rows(stream_df, self.spec)
        return valid_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).foreachBatch(self._refresh)

    def read(self) -> Result:
        return ResultStore(self.spark, self.folder).load("mixture")

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        spec = self.spec
        feature_cols = spec.feature_columns(batch_df.columns)
        categorical_cols = get_categorical_columns(
            batch_df, feature_cols, spec.categorical, spec.indicators
        )
        numeric_encoding = fit_encoding(
            batch_df,
            [name for name in feature_cols if name not in categorical_cols],
            (),
            spec.indicators,
        )
        state_df = self._absorb(
            batch_df,
            batch_id,
            list(dict.fromkeys([*spec.groups, *categorical_cols])),
            numeric_encoding,
        )
        if state_df.isEmpty():
            return

        categorical_encoding = fit_encoding(
            state_df, categorical_cols, categorical_cols
        )
        # A one-hot indicator is constant within a factor, so its column is a multiple of the intercept column.
        indicators = F.transform(
            categorical_encoding.features(), lambda flag: flag * F.col("unit")
        )
        factors_df = explode_factors(state_df, numeric_encoding.width).withColumns(
            {
                "factor": F.concat(
                    F.array("unit"), "features", indicators, F.array("label")
                ),
                "split_name": F.lit(TRAIN),
                **{name: column(name).cast("string") for name in spec.groups},
            }
        )
        data = encode_rows(
            batch_df,
            spec,
            replace(
                numeric_encoding,
                sources=numeric_encoding.sources + categorical_encoding.sources,
            ),
            None,
        )
        ResultStore(self.spark, self.folder).save(
            "mixture", train(data, self.settings, factors_df)
        )

    def _absorb(
        self,
        batch_df: DataFrame,
        batch_id: int,
        keys: list[str],
        numeric_encoding: Encoding,
    ) -> DataFrame:
        """Merge a micro-batch and return the new state. Versioning by ``batch_id`` makes replays idempotent."""
        state_output = VersionedOutput(batch_df.sparkSession, f"{self.folder}/state")
        if existing_version := state_output.find(batch_id):
            return existing_version.table("factors")
        label = column(self.spec.label).cast("double").alias("label")
        encoded_df = batch_df.select(
            *columns(keys), numeric_encoding.features().alias("features"), label
        )
        factors_df = reduce_to_factors(encoded_df, keys, numeric_encoding.width)
        if batch_id > 0:
            factors_df = reduce_to_factors(
                factors_df.unionByName(
                    state_output.find(batch_id - 1).table("factors")
                ),
                keys,
                numeric_encoding.width,
            )
        with state_output.publish(batch_id) as draft:
            draft.write({"factors": factors_df})
        return draft.table("factors")
