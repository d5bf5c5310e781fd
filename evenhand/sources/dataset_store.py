"""Persist prepared datasets by name so that they are encoded only once."""

from __future__ import annotations

import warnings
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from evenhand.operators.groups import list_groups
from evenhand.operators.prepare import DatasetSpec, Prepared, prepare
from evenhand.sources.encoding_store import read_encoding, write_encoding
from evenhand.sources.versions import VersionedOutput


@dataclass(frozen=True)
class DatasetStore:
    """A file-based store of prepared datasets. Existing datasets are never overwritten."""

    spark: SparkSession
    path: str

    def _output(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.path}/{name}")

    def __contains__(self, name: str) -> bool:
        return self._output(name).exists()

    def save(self, data: Prepared) -> Prepared:
        """Save the dataset's rows, groups, spec, encoding and binary flag, and return the stored copy.

        If the name already exists, warn and return the existing dataset unchanged.
        """
        spec = data.spec
        if spec.name in self:
            warnings.warn(
                f"The data set {spec.name!r} is stored already and stays as it is.",
                stacklevel=2,
            )
            return self.load(spec.name)
        with self._output(spec.name).publish() as draft:
            draft.write({"rows": data.rows})
            draft.write(
                {"groups": list_groups(draft.table("rows"), spec.groups, spec.keys)}
            )
            write_encoding(draft, data.encoding)
            draft.notes.update(
                spec=asdict(spec), is_binary=data.is_binary, classes=data.classes
            )
        return self.load(spec.name)

    def load(self, name: str) -> Prepared:
        version = self._output(name).current()
        metadata = version.notes
        return Prepared(
            version.table("rows"),
            DatasetSpec.from_notes(metadata["spec"]),
            read_encoding(version),
            tuple(metadata["classes"]) if metadata["is_binary"] else None,
        )

    def groups(self, name: str) -> DataFrame:
        """Return the stored dataset's groups with their IDs and row counts."""
        return self._output(name).current().table("groups")

    def load_or_prepare(
        self, spec: DatasetSpec, read_source: Callable[[], DataFrame]
    ) -> Prepared:
        """Load a stored dataset. The source is read, prepared and saved only if the dataset does not exist yet."""
        if spec.name not in self:
            return self.save(prepare(read_source(), spec))
        stored = self.load(spec.name)
        if stored.spec != spec:
            raise ValueError(
                f"{spec.name!r} is stored with a different description; choose another name."
            )
        return stored
