"""Streaming inference with stored mixtures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from evenhand.operators.expectations import compute_mixture_means
from evenhand.sources.versions import VersionedOutput, read_across_versions


@dataclass(frozen=True)
class ScoreLog:
    """An append-only table of the mean prediction and probability for each input row and mixture."""

    spark: SparkSession
    folder: str

    @property
    def _output(self) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.folder}/table")

    def follow(
        self, stream_df: DataFrame, models_df: DataFrame, num_features: int
    ) -> DataStreamWriter:
        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Version the output by batch ID so that replaying a batch after a failure is idempotent.
            if not self._output.find(batch_id):
                with self._output.publish(batch_id) as draft:
                    draft.write(
                        {
                            "scores": compute_mixture_means(
                                batch_df, models_df, num_features
                            )
                        }
                    )

        return stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).foreachBatch(append_batch)

    def read(self) -> DataFrame:
        return read_across_versions(
            self._output.versions() or [self._output.current()], "scores"
        )
