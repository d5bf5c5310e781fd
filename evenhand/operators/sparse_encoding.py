"""Sparse feature encoding for categorical columns of any cardinality.

Levels are stored in a DataFrame that Spark counts, indexes and joins to the input, so no query plan or single process
has to hold them all. Feature positions match those of the dense :class:`Encoding`.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from evenhand.functions.columns import columns
from evenhand.operators.encoding import (
    MAX_WIDTH,
    Encoding,
    Source,
    get_categorical_columns,
    build_numeric_source,
    power_of_ten,
    power_of_ten_divisors,
)
from evenhand.plans.bounded import small_row_limit
from evenhand.plans.running import running_sums
from evenhand.plans.workspace import checkpoint_table

POSITIONS = "feature_positions"
VALUES = "feature_values"
_ENTRIES_SCHEMA = (
    "position long, source_column string, level string, row_count long, part int"
)
# Long levels use their SHA-256 hex digest, which has this length, as the join key. This bounds the broadcast row size.
_MAX_KEY_BYTES = 64


@dataclass(frozen=True)
class Category:
    """A categorical column or interaction whose ``level_count`` levels are stored in the encoding's entries table.

    Levels are one-hot encoded. If ``compact``, two levels produce a single indicator for the greater one, and fewer
    than two produce a constant 0.
    """

    columns: tuple[str, ...]
    compact: bool
    level_count: int = 0

    @property
    def skipped(self) -> int:
        """The number of lowest levels dropped from the one-hot encoding."""
        return int(self.compact and self.level_count <= 2)

    @property
    def width(self) -> int:
        return 1 if self.skipped else self.level_count

    def level(self, schema: StructType) -> Column:
        """Serialize a row's level to a string. Multi-column levels use JSON, which needs no escaping for integers."""
        values = columns(self.columns)
        if len(values) == 1:
            return values[0].cast("string")
        integer_cols = {
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        }
        if not all(
            name in integer_cols and name.isascii() and name.isidentifier()
            for name in self.columns
        ):
            return F.to_json(F.struct(*values))
        fields = [
            F.concat(F.lit(f'"{name}":'), value.cast("string"))
            for name, value in zip(self.columns, values)
        ]
        return F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))

    def value_of(self, level: Column, schema: StructType) -> Column:
        """Parse a level back into its source column types, which determine the sort order."""
        fields = [schema[name] for name in self.columns]
        return (
            level.cast(fields[0].dataType)
            if len(fields) == 1
            else F.from_json(level, StructType(fields))
        )


@dataclass(frozen=True)
class SparseEncoding:
    """A fitted mapping from raw columns to sparse feature vectors.

    Attributes:
        parts: The numeric sources and categories that make up the vector, in order.
        entries: One row per numeric feature or level, with its ``position``, ``source_column``, ``level``,
            ``row_count`` (levels only) and ``part`` index. Dropped levels have a null position.
        divisors: The divisor for each of :attr:`number_positions`, if the features are rescaled.
    """

    parts: tuple[Source | Category, ...]
    entries: DataFrame = field(compare=False, repr=False)
    divisors: tuple[float, ...] | None = None

    @property
    def columns(self) -> list[str]:
        return [
            name
            for part in self.parts
            for name in (part.columns if isinstance(part, Category) else [part.column])
        ]

    @property
    def width(self) -> int:
        return sum(part.width for part in self.parts)

    @property
    def most_entries(self) -> int:
        """The maximum number of non-zero entries per row."""
        return sum(part.width if isinstance(part, Source) else 1 for part in self.parts)

    @property
    def number_positions(self) -> list[int]:
        sources = [
            (part, start)
            for part, start in zip(self.parts, _part_offsets(self.parts))
            if isinstance(part, Source)
        ]
        return [start + index for part, start in sources for index in range(part.width)]

    def encode(self, df: DataFrame, passthrough: Sequence[Column]) -> DataFrame:
        """Return ``passthrough`` plus the ascending ``feature_positions`` and ``feature_values`` of non-zero entries.

        Unseen levels produce no entry. The input is shuffled only for categories with too many levels to broadcast,
        once per such category.
        """
        divisors = dict(zip(self.number_positions, self.divisors or ()))
        encoded_parts = [
            (F.array().cast("array<long>"), F.array().cast("array<double>"))
        ]
        for index, (part, start) in enumerate(
            zip(self.parts, _part_offsets(self.parts))
        ):
            if isinstance(part, Category):
                df = self._with_position(df, index, f"_position_{index}")
                position = F.col(f"_position_{index}")
                encoded_parts.append(
                    _optional_entry(position.isNotNull(), position, F.lit(1.0))
                )
            else:
                encoded_parts.append(_encode_numeric_source(start, part, divisors))
        positions, values = (F.concat(*arrays) for arrays in zip(*encoded_parts))
        return df.select(*passthrough, positions.alias(POSITIONS), values.alias(VALUES))

    def _with_position(
        self, df: DataFrame, part_index: int, output_col: str
    ) -> DataFrame:
        """Look up the feature position of each row's level and add it as ``output_col``.

        The most frequent levels are broadcast, and the rest use a sort-merge join. To avoid skew in that join, rows
        already matched by the broadcast use their partition ID as the join key.

        Grouping tells Spark that the join keys are unique, so it can prune the joins when no vector is read. Keys often
        share a prefix, which makes them slow to sort, so their hash is the first join key.
        """
        part = self.parts[part_index]
        limit = small_row_limit(df.sparkSession)
        levels = self.entries.filter(F.col("part") == part_index).withColumn(
            "_key", _join_key(F.col("level"))
        )
        top_levels = (
            levels
            if part.level_count <= limit
            else levels.orderBy(F.desc("row_count"), "_key").limit(limit)
        )
        top_lookup = top_levels.groupBy("_key").agg(
            F.min("position").alias(output_col), F.lit(True).alias("_found")
        )
        df = df.withColumn("_key", _join_key(part.level(df.schema))).join(
            F.broadcast(top_lookup), "_key", "left"
        )
        if part.level_count > limit:
            lookup = levels.groupBy(F.xxhash64("_key").alias("_hash"), "_key").agg(
                F.min("position").alias("_rare")
            )
            salted_key = F.when(
                F.col("_found"), F.spark_partition_id().cast("string")
            ).otherwise(F.col("_key"))
            df = (
                df.withColumn("_key", salted_key)
                .withColumn("_hash", F.xxhash64("_key"))
                .join(lookup.hint("merge"), ["_hash", "_key"], "left")
                .withColumn(
                    output_col,
                    F.when(F.col("_found"), F.col(output_col)).otherwise(
                        F.col("_rare")
                    ),
                )
            )
        return df.drop("_key", "_hash", "_found", "_rare")

    def with_divisors_of_raw(self, raw_df: DataFrame) -> SparseEncoding:
        """Like :meth:`with_divisors`, but computed from raw rows to avoid joining the levels."""
        numeric_encoding = Encoding(
            tuple(part for part in self.parts if isinstance(part, Source))
        )
        if not 0 < numeric_encoding.width <= MAX_WIDTH:
            return self.with_divisors(self.encode(raw_df, []))
        encoded_df = raw_df.select(numeric_encoding.features().alias("features"))
        return replace(
            self,
            divisors=tuple(power_of_ten_divisors(encoded_df, numeric_encoding.width)),
        )

    def with_divisors(self, encoded_df: DataFrame) -> SparseEncoding:
        """Return an encoding that scales each numeric feature's maximum absolute value in ``encoded_df`` to [1, 10).

        One-hot entries are already 1 and need no scaling.
        """
        max_abs = dict(
            encoded_df.select(F.inline(F.arrays_zip(POSITIONS, VALUES)))
            .filter(F.col(POSITIONS).isin(self.number_positions))
            .groupBy(POSITIONS)
            .agg(F.max(F.abs(VALUES)))
            .collect()
        )
        return replace(
            self,
            divisors=tuple(
                power_of_ten(max_abs.get(pos)) for pos in self.number_positions
            ),
        )

    def divide(self, encoded_df: DataFrame) -> DataFrame:
        """Apply the divisors to vectors that were encoded without them."""
        pairs = ", ".join(
            f"{pos}L, {divisor!r}D"
            for pos, divisor in zip(self.number_positions, self.divisors)
        )
        divisors = F.expr(f"CAST(map({pairs}) AS MAP<BIGINT, DOUBLE>)")
        scaled = F.zip_with(
            POSITIONS,
            VALUES,
            lambda pos, value: value / F.coalesce(divisors[pos], F.lit(1.0)),
        )
        return encoded_df.withColumn(VALUES, scaled)

    def to_notes(self) -> dict[str, Any]:
        """Serialize the encoding to JSON metadata, excluding the entries table."""
        return {
            "parts": [asdict(part) for part in self.parts],
            "divisors": self.divisors,
        }

    @classmethod
    def from_notes(
        cls, metadata: Mapping[str, Any], entries: DataFrame
    ) -> SparseEncoding:
        parts = [
            (
                Category(**{**fields, "columns": tuple(fields["columns"])})
                if "columns" in fields
                else Source(**fields)
            )
            for fields in metadata["parts"]
        ]
        return cls(
            tuple(parts),
            entries,
            None if metadata["divisors"] is None else tuple(metadata["divisors"]),
        )


def fit_sparse_encoding(
    df: DataFrame,
    features: Sequence[str],
    categorical: Collection[str] = (),
    indicators: Mapping[str, str] | None = None,
    interactions: Sequence[Sequence[str]] = (),
) -> SparseEncoding:
    """Like :func:`fit_encoding`, but for any cardinality. Levels are counted in one scan and never dropped or merged.

    Each of the ``interactions`` adds one entry per observed combination of its columns, after the base features.
    """
    indicators = indicators or {}
    categorical_cols = get_categorical_columns(df, features, categorical, indicators)
    parts = [
        (
            Category((name,), True)
            if name in categorical_cols
            else build_numeric_source(df, name, indicators)
        )
        for name in features
    ]
    parts += [Category(tuple(names), False) for names in interactions]
    categories = {
        index: part for index, part in enumerate(parts) if isinstance(part, Category)
    }
    if not categories:
        return SparseEncoding(tuple(parts), _numeric_entries(df, parts))

    level_structs = [
        F.struct(F.lit(index).alias("part"), part.level(df.schema).alias("level"))
        for index, part in categories.items()
    ]
    levels = checkpoint_table(
        df.select(F.inline(F.array(*level_structs)))
        .dropna()
        .groupBy("part", "level")
        .agg(F.count("*").alias("row_count"))
    )
    level_counts = dict(levels.groupBy("part").count().collect())
    for index, part in categories.items():
        parts[index] = replace(part, level_count=level_counts.get(index, 0))
    entries = _level_entries(levels, parts, df.schema).unionByName(
        _numeric_entries(df, parts)
    )
    return SparseEncoding(tuple(parts), checkpoint_table(entries))


def _part_offsets(parts: Sequence[Source | Category]) -> list[int]:
    return list(accumulate((part.width for part in parts), initial=0))


def _level_entries(
    levels: DataFrame, parts: Sequence[Source | Category], schema: StructType
) -> DataFrame:
    categories = {
        index: part for index, part in enumerate(parts) if isinstance(part, Category)
    }
    in_part = {index: F.col("part") == index for index in categories}
    starts = _part_offsets(parts)
    values = [
        F.when(in_part[index], part.value_of(F.col("level"), schema))
        for index, part in categories.items()
    ]
    offsets = [
        F.when(in_part[index], starts[index] - part.skipped - 1)
        for index, part in categories.items()
    ]
    has_entry = [
        F.when(in_part[index], F.col("_rank") > part.skipped)
        for index, part in categories.items()
    ]
    source_names = [
        F.when(in_part[index], " x ".join(part.columns))
        for index, part in categories.items()
    ]
    max_cardinality = max(part.level_count for part in categories.values())
    typed_levels = levels.withColumn("_value", F.struct(*values))
    ranked_levels = running_sums(
        typed_levels, ["part"], "_value", {"_rank": F.lit(1)}, max_cardinality
    )
    position = F.when(F.coalesce(*has_entry), F.col("_rank") + F.coalesce(*offsets))
    return ranked_levels.select(
        position.alias("position"),
        F.coalesce(*source_names).alias("source_column"),
        "level",
        "row_count",
        "part",
    )


def _numeric_entries(df: DataFrame, parts: Sequence[Source | Category]) -> DataFrame:
    """Build the entries for numeric features, indicators and the constant 0 of single-level categories."""
    entries = []
    for index, (part, start) in enumerate(zip(parts, _part_offsets(parts))):
        if isinstance(part, Source):
            indexed_levels = enumerate(part.entry_levels, start)
            entries += [
                (position, part.column, level, None, index)
                for position, level in indexed_levels
            ]
        elif part.compact and part.level_count < 2:
            entries.append((start, part.columns[0], None, None, index))
    return df.sparkSession.createDataFrame(entries, _ENTRIES_SCHEMA).coalesce(1)


def _join_key(level: Column) -> Column:
    return F.when(F.octet_length(level) < _MAX_KEY_BYTES, level).otherwise(
        F.sha2(level, 256)
    )


def _optional_entry(
    condition: Column, position: Column, value: Column
) -> tuple[Column, Column]:
    """Return single-element position and value arrays if ``condition`` is true, otherwise empty arrays."""
    positions = F.when(condition, F.array(position.cast("long"))).otherwise(
        F.array().cast("array<long>")
    )
    return positions, F.when(condition, F.array(value)).otherwise(
        F.array().cast("array<double>")
    )


def _encode_numeric_source(
    start: int, source: Source, divisors: Mapping[int, float]
) -> tuple[Column, Column]:
    """Return the positions and values of a numeric column's non-zero entries.

    Higher-order functions don't support codegen, so they are only used for array columns.
    """
    if source.is_single:
        value = F.expr(source.number_sql())
        return _optional_entry(
            value != 0, F.lit(start), value / divisors[start] if divisors else value
        )
    values = F.expr(source.array_sql(coded=False))
    entries = F.transform(
        values,
        lambda value, index: F.struct(index.alias("index"), value.alias("value")),
    )
    nonzero_entries = F.filter(entries, lambda entry: entry.value != 0)
    scales = F.lit(
        [divisors[start + index] for index in range(source.width) if divisors]
    ).cast("array<double>")
    return (
        F.transform(nonzero_entries, lambda entry: entry["index"].cast("long") + start),
        F.transform(
            nonzero_entries,
            lambda entry: entry.value
            / F.coalesce(F.get(scales, entry["index"]), F.lit(1.0)),
        ),
    )
