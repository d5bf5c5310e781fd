"""Encode columns as numeric feature vectors, using encodings that can be saved and applied to new data."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from decimal import Decimal
from itertools import accumulate, groupby
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StringType

from evenhand.functions.columns import column, quoted
from evenhand.plans.bounded import collect_if_small

# Fitting on dense vectors uses a width x width matrix, which takes about 130 MB at this limit.
MAX_WIDTH = 4096
_COUNT_SKETCH_BITS = 14
_MAX_LEVELS_IN_TURN = 64


class TooManyFeaturesError(ValueError):
    """Raised when there are too many features for a dense vector. Sparse encodings have no such limit."""


def check_width(width: int) -> None:
    if width > MAX_WIDTH:
        raise TooManyFeaturesError(
            f"{width} features need a sparse encoding; a dense one takes {MAX_WIDTH}."
        )


def _sql_string_literal(value: str) -> str:
    """Return a SQL string literal, hex-encoded so quotes, backslashes and variable markers need no escaping."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


@dataclass(frozen=True)
class Source:
    """Specifies how one input column is encoded in the feature vector.

    Attributes:
        column: The input column name.
        levels: The known values of a categorical column, as ordered strings. Three or more are one-hot
            encoded, two produce one indicator for the greater value, and fewer produce a constant 0.
        indicator: A value to test for instead, producing one 0/1 feature regardless of any other values.
        length: The array length, if the column is already a numeric array.
    """

    column: str
    levels: tuple[str, ...] | None = None
    indicator: str | None = None
    length: int | None = None

    @property
    def entry_levels(self) -> tuple[str | None, ...]:
        """The level that sets each output feature to 1, or None if there is no such level."""
        if self.indicator is not None:
            return (self.indicator,)
        if self.levels is None:
            return (None,) * (1 if self.length is None else self.length)
        return self.levels if len(self.levels) > 2 else self.levels[1:] or (None,)

    @property
    def width(self) -> int:
        return len(self.entry_levels)

    @property
    def names(self) -> list[str]:
        if self.length is not None:
            return [f"{self.column}[{index}]" for index in range(self.length)]
        return [
            self.column if level is None else f"{self.column}={level}"
            for level in self.entry_levels
        ]

    @property
    def _text(self) -> str:
        return f"CAST({quoted(self.column)} AS STRING)"

    @property
    def is_single(self) -> bool:
        """Whether the column is encoded as a scalar rather than an array."""
        return self.length is None and len(self.entry_levels) == 1

    def number_sql(self) -> str:
        """Return the SQL expression for a scalar source."""
        if self.levels is None and self.indicator is None:
            return f"CAST({quoted(self.column)} AS DOUBLE)"
        (level,) = self.entry_levels
        return (
            "0D"
            if level is None
            else f"CAST({self._text} = {_sql_string_literal(level)} AS DOUBLE)"
        )

    @property
    def is_one_hot(self) -> bool:
        return self.length is None and not self.is_single

    def _level_number_sql(self) -> str:
        """Return SQL for the 1-based level index (0 if unseen), using binary search at high cardinality."""
        if len(self.levels) <= _MAX_LEVELS_IN_TURN:
            return f"array_position(array({', '.join(map(_sql_string_literal, self.levels))}), {self._text})"
        levels, indices = zip(
            *sorted((level, index) for index, level in enumerate(self.levels, start=1))
        )
        levels_sql = f"array({', '.join(map(_sql_string_literal, levels))})"
        indices_sql = f"array({', '.join(map(str, indices))})"
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(len(levels).bit_length()))
        )
        advance = f"(_below, _step) -> _below + IF(get({levels_sql}, _below + _step - 1) < {self._text}, _step, 0)"
        finish = f"_below -> IF(get({levels_sql}, _below) = {self._text}, {indices_sql}[_below], 0)"
        return f"IF({self._text} IS NULL, NULL, aggregate(array({steps}), 0, {advance}, {finish}))"

    def array_sql(self, coded: bool) -> str:
        """Return SQL for a non-scalar source. If ``coded``, a categorical is its 1-based level index (0 if unseen)."""
        if self.levels is None:
            return f"CAST({quoted(self.column)} AS ARRAY<DOUBLE>)"
        num_levels = len(self.levels)
        index_sql = self._level_number_sql()
        if coded:
            return f"array(double({index_sql}))"
        # Slice each one-hot vector from one constant array so the generated code doesn't grow with cardinality.
        template_sql = f"concat(array_repeat(0D, {num_levels}), array(1D), array_repeat(0D, {num_levels}))"
        return (
            f"slice({template_sql}, {num_levels + 2} - int({index_sql}), {num_levels})"
        )


@dataclass(frozen=True)
class Encoding:
    """A feature vector specification: ordered sources and optional per-feature scaling divisors."""

    sources: tuple[Source, ...]
    divisors: tuple[float, ...] | None = None

    @property
    def names(self) -> list[str]:
        return [name for source in self.sources for name in source.names]

    @property
    def columns(self) -> list[str]:
        return [source.column for source in self.sources]

    @property
    def width(self) -> int:
        return len(self.names)

    @property
    def spans(self) -> tuple[int, ...]:
        """The number of features represented by each element of :meth:`codes`."""
        widths = [
            (source.is_one_hot, len(source.entry_levels)) for source in self.sources
        ]
        return tuple(
            span
            for is_one_hot, width in widths
            for span in ([width] if is_one_hot else [1] * width)
        )

    @property
    def code_divisors(self) -> list[float]:
        """The divisor for each element of :meth:`codes`. One-hot features always have a divisor of 1."""
        return [self.divisors[end - 1] for end in accumulate(self.spans)]

    def features(self) -> Column:
        """Return the feature vector column. Unseen levels are encoded as all zeros."""
        vector = F.expr(f"concat({', '.join(self._arrays_sql(coded=False))})")
        return vector if self.divisors is None else divide(vector, self.divisors)

    def codes(self) -> Column:
        """Return the index-encoded vector passed to classifiers, with one element per categorical column."""
        vector = F.expr(f"concat({', '.join(self._arrays_sql(coded=True))})")
        return vector if self.divisors is None else divide(vector, self.code_divisors)

    def _arrays_sql(self, coded: bool) -> Iterator[str]:
        for is_single, sources in groupby(
            self.sources, lambda source: source.is_single
        ):
            if is_single:
                yield f"array({', '.join(source.number_sql() for source in sources)})"
            else:
                yield from (source.array_sql(coded) for source in sources)
        if not self.sources:
            yield "CAST(array() AS ARRAY<DOUBLE>)"

    def unseen_count(self) -> Column:
        """Count the categorical columns with an unseen level in each row."""
        categoricals = [source for source in self.sources if source.levels is not None]
        unseen_flags = [
            ~column(source.column).cast("string").isin(list(source.levels))
            for source in categoricals
        ]
        return sum((flag.cast("int") for flag in unseen_flags), F.lit(0))

    def to_notes(self) -> dict[str, Any]:
        """Serialize to a JSON-compatible dict, including the source column and level at each vector position."""
        entries = [
            (source.column, level)
            for source in self.sources
            for level in source.entry_levels
        ]
        positions = [
            {"position": position, "source_column": name, "level": level}
            for position, (name, level) in enumerate(entries)
        ]
        return {**asdict(self), "positions": positions}

    @classmethod
    def from_notes(cls, notes: Mapping[str, Any]) -> Encoding:
        sources = [Source(**fields) for fields in notes["sources"]]
        return cls(
            tuple(
                (
                    item
                    if item.levels is None
                    else replace(item, levels=tuple(item.levels))
                )
                for item in sources
            ),
            None if notes["divisors"] is None else tuple(notes["divisors"]),
        )


def get_categorical_columns(
    rows: DataFrame,
    features: Sequence[str],
    categorical: Collection[str],
    indicators: Collection[str],
) -> list[str]:
    """Return the feature columns that are strings or listed in ``categorical``, excluding indicators."""
    is_string = {
        field.name: isinstance(field.dataType, StringType) for field in rows.schema
    }
    return [
        name
        for name in features
        if name not in indicators and (name in categorical or is_string[name])
    ]


def fit_encoding(
    rows: DataFrame,
    features: Sequence[str],
    categorical: Collection[str] = (),
    indicators: Mapping[str, str] | None = None,
) -> Encoding:
    """Fit an encoding for ``features`` on rows without nulls, collecting all levels in a single scan.

    String columns and those listed in ``categorical`` are treated as categorical. Each column in ``indicators``
    is encoded as a single 0/1 test for the value it maps to.
    """
    indicators = indicators or {}
    levels = _find_levels(
        rows, get_categorical_columns(rows, features, categorical, indicators)
    )

    def build_source(name: str) -> Source:
        if name not in levels:
            return build_numeric_source(rows, name, indicators)
        is_numeric = isinstance(rows.schema[name].dataType, NumericType)
        return Source(
            name, tuple(sorted(levels[name], key=Decimal if is_numeric else str))
        )

    encoding = Encoding(tuple(build_source(name) for name in features))
    check_width(encoding.width)
    return encoding


def build_numeric_source(
    rows: DataFrame, name: str, indicators: Mapping[str, str]
) -> Source:
    """Build the :class:`Source` for a non-categorical column."""
    data_type = rows.schema[name].dataType
    if name in indicators:
        return Source(name, indicator=indicators[name])
    if isinstance(data_type, (NumericType, BooleanType)):
        return Source(name)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return Source(name, length=_common_array_length(rows, name))
    raise ValueError(
        f"The column {name!r} of type {data_type.simpleString()} can't be a feature."
    )


def _unpivot_levels(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into (``column_name``, ``level``) rows."""
    pairs = ", ".join(
        f"{_sql_string_literal(name)}, CAST({quoted(name)} AS STRING)" for name in names
    )
    return rows.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, level)")


def _find_levels(rows: DataFrame, names: Sequence[str]) -> dict[str, list[str]]:
    levels: dict[str, list[str]] = {name: [] for name in names}
    if names:
        distinct_levels = collect_if_small(
            _unpivot_levels(rows, names).dropna().distinct(), MAX_WIDTH
        )
        if distinct_levels is None:
            raise TooManyFeaturesError(
                f"{list(names)} have over {MAX_WIDTH} levels, and need a sparse encoding."
            )
        for row in distinct_levels.to_pylist():
            levels[row["column_name"]].append(row["level"])
    return levels


def _common_array_length(rows: DataFrame, name: str) -> int:
    min_length, max_length = rows.agg(
        F.min(F.size(column(name))), F.max(F.size(column(name)))
    ).first()
    if min_length != max_length:
        raise ValueError(
            f"The arrays in {name!r} have between {min_length} and {max_length} entries."
        )
    return max_length or 0


def estimate_levels(rows: DataFrame) -> DataFrame:
    """Return each string column's exact ``null_count`` and its cardinality (``level_estimate``) to about 1%.

    Only HyperLogLog sketches are shuffled, so this is cheap even for free text.
    """
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]

    def profile_column(name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashed = F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(column(name).isNull()).alias("null_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _COUNT_SKETCH_BITS)).alias(
                "level_estimate"
            ),
        )

    return rows.agg(
        F.array(*map(profile_column, string_cols)).alias("profiles")
    ).select(F.inline("profiles"))


def finite_vector(names: Sequence[str]) -> Column:
    """Assemble numeric columns into an array of doubles, replacing NaN and infinities with null."""
    casts = [f"CAST({quoted(name)} AS DOUBLE)" for name in names]
    elements = [f"IF(abs({expr}) < double('inf'), {expr}, NULL)" for expr in casts]
    return F.expr(f"array({', '.join(elements)})")


def power_of_ten_divisors(rows: DataFrame, width: int) -> tuple[float, ...]:
    """Return the maximum absolute value of each element of ``features``, rounded down to a power of ten.

    Values must be finite or null. A feature with only zeros or nulls gets a divisor of 1.
    """
    max_exprs = ", ".join(f"max(abs(features[{index}]))" for index in range(width))
    max_abs_values = rows.selectExpr(f"array({max_exprs})").first()[0]
    return tuple(map(power_of_ten, max_abs_values))


def power_of_ten(magnitude: float | None) -> float:
    """Round ``magnitude`` down to a power of ten, or return 1 if it is zero or None."""
    return float(f"1e{Decimal(repr(magnitude)).adjusted()}") if magnitude else 1.0


def divide(vector: Column, divisors: Sequence[float]) -> Column:
    """Divide ``vector`` element-wise by ``divisors``."""
    divisor_array = F.expr(
        f"array({', '.join(f'{divisor!r}D' for divisor in divisors)})"
    )
    return F.zip_with(vector, divisor_array, lambda value, divisor: value / divisor)
