"""Save and load training results by name."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from evenhand.operators.prepare import DatasetSpec
from evenhand.sources.encoding_store import read_encoding, write_encoding
from evenhand.sources.versions import VersionedOutput, Version
from evenhand.training.result import Result


@dataclass(frozen=True)
class ResultStore:
    """A directory of named results. Saving fully overwrites the named result without affecting the others."""

    spark: SparkSession
    path: str

    def _output(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.path}/{name}")

    def save(self, name: str, result: Result) -> Result:
        """Write the settings, models, history, reports and encoding, and return the stored copy."""
        with self._output(name).publish() as staged:
            staged.write(
                {
                    "runs": result.runs,
                    "models": result.models,
                    "history": result.history,
                    **result.reports,
                }
            )
            write_encoding(staged, result.encoding)
            staged.notes.update(
                spec=asdict(result.spec),
                classes=result.classes,
                reports=list(result.reports),
            )
        return _read(staged.reopen())

    def merge(self, name: str, result: Result) -> Result:
        """Upsert runs into the named result by ``run_id``, replacing matching runs and keeping the rest.

        Returns the full merged result. Reports must also have a ``run_id`` column.
        """
        existing = self.load(name) if self._output(name).exists() else None
        if (
            existing is None
            or existing.runs.join(result.runs, "run_id", "left_anti").isEmpty()
        ):
            return self.save(name, result)
        if (existing.spec, existing.encoding, [*existing.reports]) != (
            result.spec,
            result.encoding,
            [*result.reports],
        ):
            raise ValueError(
                f"The other runs stored as {name!r} have other features or reports; choose another name."
            )

        def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            key = "run_id" if "run_id" in updates_df.columns else "mixture_id"
            return updates_df.unionByName(
                existing_df.join(
                    result.runs.select("run_id").toDF(key), key, "left_anti"
                )
            )

        tables = {
            table: upsert(getattr(existing, table), getattr(result, table))
            for table in ("runs", "models", "history")
        }
        reports = {
            report: upsert(existing.reports[report], df)
            for report, df in result.reports.items()
        }
        return self.save(name, replace(result, **tables, reports=reports))

    def load(self, name: str) -> Result:
        """Load the latest version of the named result. Raises ``FileNotFoundError`` if there is none."""
        return _read(self._output(name).current())


def _read(version: Version) -> Result:
    metadata = version.notes
    return Result(
        DatasetSpec.from_notes(metadata["spec"]),
        read_encoding(version),
        None if metadata["classes"] is None else tuple(metadata["classes"]),
        version.table("runs"),
        version.table("models"),
        version.table("history"),
        {report: version.table(report) for report in metadata["reports"]},
    )
