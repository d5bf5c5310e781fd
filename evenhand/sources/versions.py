"""Versioned outputs, updated by publishing a new version without deleting the previous one.

An output is a directory of numbered versions. A version's tables are written first, then the manifest that marks it
complete, and finally the ``_current.json`` pointer. As a result, a job that fails midway leaves the current version
intact, multiple tables are updated atomically, in-flight reads of the previous version can finish, and readers resolve
the current version from a fixed path. Cleanup of superseded versions is left to the storage retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenhand.functions.columns import columns
from evenhand.plans.concurrent import run_concurrently

MANIFEST_FILE = "_manifest.json"
CURRENT_POINTER_FILE = "_current.json"

# These options preserve whitespace, quotes and line breaks inside values across a write/read round trip.
LOSSLESS_CSV_OPTIONS = {
    "format": "csv",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". Spark reads both as null unless nullValue is overridden.
_CSV_READ_OPTIONS = {"nullValue": "\0null\0"}


def _is_csv(table_name: str) -> bool:
    return table_name.endswith(".csv")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def _write_json(spark: SparkSession, path: str, content: Mapping[str, Any]) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(json.dumps(content, indent=1), "utf-8"))


@dataclass
class Version:
    """A snapshot of named tables and their metadata. Tables named ``*.csv`` are CSV; all others are Parquet."""

    spark: SparkSession
    number: int
    folder: str

    @cached_property
    def manifest(self) -> dict[str, Any]:
        return _read_json(self.spark, self.path(MANIFEST_FILE))

    @property
    def notes(self) -> dict[str, Any]:
        return self.manifest["notes"]

    @property
    def name(self) -> str:
        """The version's directory name, relative to the output path."""
        return self.folder.rpartition("/")[2]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> DataFrame:
        return read_across_versions([self], name)


class Draft(Version):
    """An uncommitted version, visible only to its writer."""

    @cached_property
    def manifest(self) -> dict[str, Any]:
        return {"schemas": {}, "splittable": [], "notes": {}}

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            [partial(self._write_table, name, df) for name, df in tables.items()],
        )
        self.manifest["schemas"].update(
            {name: df.schema.jsonValue() for name, df in tables.items()}
        )

    def _write_table(self, name: str, df: DataFrame) -> None:
        """Write a table. CSV is marked splittable unless embedded line breaks require whole-file reads."""
        if not _is_csv(name):
            return df.write.parquet(self.path(name))
        header = F.lit("".join(df.columns))
        string_cols = columns(col for col, dtype in df.dtypes if dtype == "string")
        observation = Observation()
        multiline_count = F.count_if(
            F.concat_ws("", header, *string_cols).rlike("[\r\n]")
        )
        df.observe(observation, multiline_count.alias("broken")).write.save(
            self.path(name), **LOSSLESS_CSV_OPTIONS
        )
        if not observation.get["broken"]:
            self.manifest["splittable"].append(name)

    def commit(self) -> None:
        fs, pending_path = _resolve_hadoop_path(
            self.spark, self.path(f"{MANIFEST_FILE}.pending")
        )
        _write_json(self.spark, pending_path.toString(), self.manifest)
        if not fs.rename(
            pending_path, _resolve_hadoop_path(self.spark, self.path(MANIFEST_FILE))[1]
        ):
            raise OSError(f"Could not publish {self.folder}.")
        _write_json(
            self.spark,
            f"{self.folder.rpartition('/')[0]}/{CURRENT_POINTER_FILE}",
            {"version": self.name},
        )

    def reopen(self) -> Version:
        """Reopen this version from storage for reading, even if it has since been superseded."""
        return Version(self.spark, self.number, self.folder)


def read_across_versions(versions: Sequence[Version], name: str) -> DataFrame:
    """Read the table ``name`` from multiple versions of an output in a single scan."""
    latest = versions[-1]
    reader = latest.spark.read.schema(
        StructType.fromJson(latest.manifest["schemas"][name])
    )
    paths = [version.path(name) for version in versions]
    if not _is_csv(name):
        return reader.parquet(*paths)
    splittable = all(
        name in version.manifest.get("splittable", ()) for version in versions
    )
    return reader.load(
        paths, multiLine=not splittable, **LOSSLESS_CSV_OPTIONS, **_CSV_READ_OPTIONS
    )


@dataclass(frozen=True)
class VersionedOutput:
    """The versions stored under one path. Assumes a single writer at a time."""

    spark: SparkSession
    path: str

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        return self._matching("[0-9]*")

    def named(self, name: str) -> Version:
        return Version(
            self.spark, int(name[1:].partition("-")[0]), f"{self.path}/{name}"
        )

    def find(self, number: int) -> Version | None:
        """Return the committed version with this number, if any. Only older versions need a directory listing."""
        latest = self.newest()
        if latest is None or number >= latest.number:
            return latest if latest and number == latest.number else None
        return next(iter(self._matching(f"{number:010d}")), None)

    def _matching(self, number_glob: str) -> list[Version]:
        fs, pattern = _resolve_hadoop_path(
            self.spark, f"{self.path}/v{number_glob}-*/{MANIFEST_FILE}"
        )
        version_dirs = sorted(
            status.getPath().getParent().getName()
            for status in fs.globStatus(pattern) or ()
        )
        return list(
            {
                version.number: version for version in map(self.named, version_dirs)
            }.values()
        )

    def newest(self) -> Version | None:
        """Return the current version, if any. Falls back to listing versions if the pointer is missing or truncated."""
        fs, pointer_path = _resolve_hadoop_path(
            self.spark, f"{self.path}/{CURRENT_POINTER_FILE}"
        )
        if fs.exists(pointer_path):
            with suppress(json.JSONDecodeError):
                return self.named(
                    _read_json(self.spark, pointer_path.toString())["version"]
                )
        return next(reversed(self.versions()), None)

    def exists(self) -> bool:
        return self.newest() is not None

    def current(self) -> Version:
        """Return the current version. Raises ``FileNotFoundError`` if there is none."""
        if (latest := self.newest()) is None:
            raise FileNotFoundError(f"Nothing is stored at {self.path}.")
        return latest

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Draft]:
        """Yield a draft, by default of the next version, and commit it only if the block exits without an error."""
        if number is None:
            number = latest.number + 1 if (latest := self.newest()) else 1
        # The random suffix isolates a retry from partial output left by a failed attempt.
        draft = Draft(
            self.spark, number, f"{self.path}/v{number:010d}-{uuid.uuid4().hex[:8]}"
        )
        yield draft
        draft.commit()
