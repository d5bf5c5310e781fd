"""Small synthetic corpora and edge-case inputs that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ré", "ßa", "ti", "vo", "zu", "語", "ph"]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position, word in zip(rng.sample(range(len(tokens)), count), words(rng, count)):
        tokens[position] = word
    return " ".join(tokens)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    **columns: Sequence,
) -> DataFrame:
    """Create a three-partition DataFrame of (doc_id, text) plus any extra string ``columns``."""
    rows = list(rows)
    arrays = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], "str"),
    }
    arrays |= {name: pa.array(values, "str") for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, plus one whose name needs quoting."""
    conflicting_names = [
        "_found",
        "_record",
        "_row",
        "_lane",
        "digest",
        "size",
        "count",
        "odd.name",
        *names,
    ]
    return docs.withColumns(dict.fromkeys(conflicting_names, F.lit("clutter")))


def read_parquet_rows(data_dir: Path, name: str = "documents") -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()
