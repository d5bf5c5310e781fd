"""Build model-ready training data from a raw table and its dataset spec."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, FloatType, NumericType

from evenhand.functions.columns import column, columns, quoted
from evenhand.operators.encoding import (
    Encoding,
    TooManyFeaturesError,
    divide,
    fit_encoding,
    power_of_ten_divisors,
)
from evenhand.operators.groups import GROUP_KEYS, POPULATION_TYPE
from evenhand.operators.labels import detect_binary_classes
from evenhand.operators.sparse_encoding import (
    POSITIONS,
    VALUES,
    SparseEncoding,
    fit_sparse_encoding,
)
from evenhand.operators.splits import TRAIN, hold_out

CODES = "feature_codes"
# Columns that can store a row's feature vector.
VECTOR_COLUMNS = ("features", CODES, POSITIONS, VALUES)
# Columns added during preparation and training, alongside the key and group columns.
RESERVED_NAMES = frozenset(
    [
        *VECTOR_COLUMNS,
        "label",
        "split_name",
        "mass",
        "weight",
        "row_count",
        "label_class",
        "factor",
        "cells",
    ]
) | {POPULATION_TYPE, *GROUP_KEYS}


@dataclass(frozen=True)
class DatasetSpec:
    """Column roles and preprocessing options for a dataset.

    Attributes:
        name: The name under which the prepared data is stored.
        label: The column to predict.
        groups: The group columns, one per group type.
        keys: The columns that identify a row. They are never used as features. If empty, holdout and sampling
            are based on row contents, and groups are numbered by name.
        features: The feature columns, in order. Empty means all columns. The label is always excluded.
        groups_as_features: Whether group columns may also be used as features.
        categorical: Numeric columns to treat as categorical.
        indicators: Columns encoded as a single indicator for the given value instead of being one-hot encoded.
        drop_groups: Subgroups to exclude, each as ``column@value``.
        classes: The label values for class 0 and class 1. Rows with any other label are dropped.
        detect_classes: Whether to map a label with exactly two values to 0 and 1 when ``classes`` is not set.
        drop_incomplete: Whether to drop rows with null, NaN or infinity in a used column instead of raising an error.
        interactions: Lists of columns to cross. Each observed combination of values adds a binary feature.
        sparse: Whether to force sparse feature vectors. They are always used if there are interactions or too many
            features for a dense vector.
    """

    name: str
    label: str
    groups: tuple[str, ...]
    keys: tuple[str, ...] = ()
    features: tuple[str, ...] = ()
    groups_as_features: bool = False
    categorical: tuple[str, ...] = ()
    indicators: Mapping[str, str] = field(default_factory=dict)
    drop_groups: tuple[str, ...] = ()
    classes: tuple[Any, Any] | None = None
    detect_classes: bool = True
    drop_incomplete: bool = True
    interactions: tuple[tuple[str, ...], ...] = ()
    sparse: bool = False

    @classmethod
    def from_notes(cls, metadata: Mapping[str, Any]) -> DatasetSpec:
        """Build a spec from JSON metadata."""
        return cls(**{name: _as_tuples(value) for name, value in metadata.items()})

    @property
    def interacting_columns(self) -> list[str]:
        return [name for names in self.interactions for name in names]

    def feature_columns(self, available_columns: Sequence[str]) -> list[str]:
        excluded = {
            self.label,
            *self.keys,
            *(() if self.groups_as_features else self.groups),
        }
        return [
            name
            for name in dict.fromkeys(self.features or available_columns)
            if name not in excluded
        ]

    def check(self, available_columns: Sequence[str]) -> None:
        """Raise ``ValueError`` if the spec is invalid for a table with the given columns."""
        required = [
            *self.keys,
            self.label,
            *self.groups,
            *self.features,
            *self.categorical,
            *self.indicators,
        ]
        required += [
            _parse_subgroup(subgroup)[0] for subgroup in self.drop_groups
        ] + self.interacting_columns
        if missing := sorted(set(required) - set(available_columns)):
            raise ValueError(
                f"The description of {self.name!r} names missing columns: {missing}."
            )
        if reserved := sorted({*self.keys, *self.groups}.intersection(RESERVED_NAMES)):
            raise ValueError(
                f"Rename the key or group columns {reserved}; prepared data uses these names."
            )
        if not self.groups:
            raise ValueError(f"The description of {self.name!r} needs a group column.")
        if self.label in self.interacting_columns or not all(self.interactions):
            raise ValueError(
                f"The interactions of {self.name!r} must each name a column, and none the label."
            )


def _as_tuples(value: Any) -> Any:
    return tuple(map(_as_tuples, value)) if isinstance(value, list) else value


class _EncodingLineage(NamedTuple):
    """The valid ``raw`` rows and the ``encoded`` DataFrame derived from them."""

    raw: DataFrame
    encoded: DataFrame


@dataclass(frozen=True)
class Prepared:
    """Encoded training data.

    ``rows`` contains the key and group columns, ``features`` and ``label``. It may also contain ``split_name``;
    ``mass``, the number of rows that each row represents; and ``feature_codes``, the features with one entry per
    categorical column. With a sparse encoding, ``feature_positions`` and ``feature_values`` replace ``features``.
    For a binary label, ``classes`` holds the raw values mapped to 0 and 1.
    """

    rows: DataFrame
    spec: DatasetSpec
    encoding: Encoding | SparseEncoding
    classes: tuple[Any, Any] | None
    origin: _EncodingLineage | None = field(default=None, compare=False, repr=False)

    @property
    def is_sparse(self) -> bool:
        return isinstance(self.encoding, SparseEncoding)

    @property
    def is_binary(self) -> bool:
        return self.classes is not None

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns used as the sampling key."""
        vector_cols = (POSITIONS, VALUES) if self.is_sparse else ("features",)
        return self.spec.keys or (*self.spec.groups, *vector_cols, "label")

    def with_holdout(self, test_size: float, seed: int) -> Prepared:
        """Add a train/validation split, stratified by group unless multiple group types overlap."""
        strata = self.spec.groups if len(self.spec.groups) == 1 else ()
        split_df = hold_out(
            self.rows.drop("split_name"), self.identity, test_size, seed, strata
        )
        return replace(self, rows=split_df.drop("stratum_rows", "validation_rows"))

    def rescaled(self) -> Prepared:
        """Scale each feature by a power of ten so that its maximum absolute training value is in [1, 10)."""
        if self.encoding.divisors is not None:
            return self
        if self.origin and self.origin.encoded is self.rows:
            raw_df = self.origin.raw
            return encode_rows(
                raw_df,
                self.spec,
                self.encoding.with_divisors_of_raw(raw_df),
                self.classes,
            )
        has_split = "split_name" in self.rows.columns
        train_df = (
            self.rows.filter(F.col("split_name") == TRAIN) if has_split else self.rows
        )
        if self.is_sparse:
            encoding = self.encoding.with_divisors(train_df)
            return replace(self, rows=encoding.divide(self.rows), encoding=encoding)
        if CODES in self.rows.columns:
            spans = self.encoding.spans
            code_divisors = power_of_ten_divisors(
                train_df.select(F.col(CODES).alias("features")), len(spans)
            )
            divisors = tuple(
                divisor if span == 1 else 1.0
                for divisor, span in zip(code_divisors, spans)
                for _ in range(span)
            )
        else:
            divisors = power_of_ten_divisors(train_df, self.encoding.width)
        encoding = replace(self.encoding, divisors=divisors)
        scales = {"features": divisors, CODES: encoding.code_divisors}
        scaled_cols = {
            name: divide(F.col(name), scale)
            for name, scale in scales.items()
            if name in self.rows.columns
        }
        return replace(self, rows=self.rows.withColumns(scaled_cols), encoding=encoding)


def _parse_subgroup(subgroup: str) -> tuple[str, str]:
    name, separator, value = subgroup.partition("@")
    if not separator:
        raise ValueError(f"A subgroup is written as column@value, not {subgroup!r}.")
    return name, value


def drop_subgroups(df: DataFrame, subgroups: Iterable[str]) -> DataFrame:
    """Drop rows matching any ``column@value``. Values are compared as strings, so numeric codes also work."""
    for name, value in map(_parse_subgroup, subgroups):
        df = df.filter(~column(name).cast("string").eqNullSafe(value))
    return df


def is_complete(df: DataFrame, column_names: Iterable[str]) -> Column:
    """Return a predicate that is true for rows with no null, NaN or infinity in the given columns."""
    schema, conditions = df.schema, ["true"]
    for name in dict.fromkeys(column_names):
        conditions.append(f"{quoted(name)} IS NOT NULL")
        if isinstance(schema[name].dataType, (DoubleType, FloatType)):
            conditions.append(f"abs({quoted(name)}) < double('inf')")
        elif isinstance(schema[name].dataType, ArrayType):
            conditions.append(
                f"forall({quoted(name)}, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
            )
    return F.expr(" AND ".join(conditions))


def filter_complete_rows(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Drop rows with null, NaN or infinity in the given columns."""
    return df.filter(is_complete(df, column_names))


def filter_valid_rows(raw_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Validate ``spec`` and apply its subgroup, completeness and label filters."""
    spec.check(raw_df.columns)
    df = drop_subgroups(raw_df, spec.drop_groups)
    used_cols = [
        *spec.groups,
        *spec.feature_columns(raw_df.columns),
        *spec.interacting_columns,
        spec.label,
    ]
    row_is_complete = is_complete(df, used_cols)
    if not spec.drop_incomplete and not df.filter(~row_is_complete).isEmpty():
        raise ValueError(f"{spec.name!r} has rows with null, NaN or infinite values.")
    df = df.filter(row_is_complete)
    return (
        df
        if spec.classes is None
        else df.filter(column(spec.label).isin(*spec.classes))
    )


def encode_rows(
    df: DataFrame,
    spec: DatasetSpec,
    encoding: Encoding | SparseEncoding,
    classes: tuple[Any, Any] | None,
    with_codes: bool = False,
) -> Prepared:
    """Encode valid rows using a fitted encoding and known label classes."""
    label = (
        (column(spec.label) if classes is None else column(spec.label) == classes[1])
        .cast("double")
        .alias("label")
    )
    id_cols = columns(dict.fromkeys([*spec.keys, *spec.groups]))
    if isinstance(encoding, SparseEncoding):
        encoded_df = encoding.encode(df, [*id_cols, label])
        return Prepared(
            encoded_df, spec, encoding, classes, _EncodingLineage(df, encoded_df)
        )
    codes = [encoding.codes().alias(CODES)] if with_codes else []
    return Prepared(
        df.select(*id_cols, encoding.features().alias("features"), label, *codes),
        spec,
        encoding,
        classes,
    )


def encode_unlabelled(
    raw_df: DataFrame, encoding: Encoding | SparseEncoding, passthrough: Sequence[str]
) -> DataFrame:
    """Return the ``passthrough`` columns and feature vectors, dropping rows that are incomplete in either."""
    df = filter_complete_rows(raw_df, [*passthrough, *encoding.columns])
    if isinstance(encoding, SparseEncoding):
        return encoding.encode(df, columns(passthrough))
    return df.select(*columns(passthrough), encoding.features().alias("features"))


def prepare(raw_df: DataFrame, spec: DatasetSpec) -> Prepared:
    """Drop excluded and incomplete rows, encode the features and map a binary label to 0 and 1."""
    valid_df = filter_valid_rows(raw_df, spec)
    classes = spec.classes
    if classes is None and spec.detect_classes:
        classes = detect_binary_classes(valid_df, spec.label)
    if classes is None and not isinstance(
        valid_df.schema[spec.label].dataType, (NumericType, BooleanType)
    ):
        raise ValueError(
            f"The label {spec.label!r} is neither a number nor two-valued."
        )
    fit_args = spec.feature_columns(raw_df.columns), spec.categorical, spec.indicators
    if not (spec.sparse or spec.interactions):
        with suppress(TooManyFeaturesError):
            encoding = fit_encoding(valid_df, *fit_args)
            with_codes = classes is not None and any(
                source.is_one_hot for source in encoding.sources
            )
            return encode_rows(valid_df, spec, encoding, classes, with_codes)
    return encode_rows(
        valid_df,
        spec,
        fit_sparse_encoding(valid_df, *fit_args, spec.interactions),
        classes,
    )
