"""Synthetic training data in which each group has its own linear model."""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import draws
from evenhand.functions.scores import dot
from evenhand.operators.prepare import DatasetSpec

_VALUES_PER_TASK = 16_000_000


@dataclass(frozen=True)
class SyntheticSpec:
    """Configuration for a synthetic dataset.

    Attributes:
        rows: The number of rows.
        features: The number of features.
        noise: The standard deviation of the noise in the label.
        group_types: The number of group columns. Features and label are averaged over the group types.
        min_groups: The minimum number of groups per group type.
        max_groups: The maximum number of groups per group type.
        min_group_size: The minimum number of rows per group.
        mean_range: Each group's feature means are sampled uniformly from ``[-mean_range, mean_range]``.
        spread: The standard deviation of normal features, and the half-width of uniform ones.
        uniform_features: The number of trailing features that are uniformly rather than normally distributed.
        intercept_scale: The standard deviation of the groups' intercepts.
        seed: The random seed. The output is deterministic regardless of cluster size.
    """

    rows: int
    features: int = 10
    noise: float = 1.0
    group_types: int = 1
    min_groups: int = 2
    max_groups: int = 4
    min_group_size: int = 30
    mean_range: float = 0.0
    spread: float = 1.0
    uniform_features: int = 0
    intercept_scale: float = 0.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 1 <= self.min_groups <= self.max_groups
            or min(self.min_group_size, self.group_types) < 1
        ):
            raise ValueError(
                "There must be at least one group type, one group and one row per group."
            )
        if self.min_groups * self.min_group_size > self.rows:
            raise ValueError(
                f"{self.rows} rows can't fill {self.min_groups} groups of {self.min_group_size}."
            )
        if not 0 <= self.uniform_features <= self.features:
            raise ValueError("There can't be more uniform features than features.")

    @property
    def group_columns(self) -> tuple[str, ...]:
        return tuple(f"type_{number}" for number in range(1, self.group_types + 1))

    def dataset(
        self, name: str, binary: bool = False, groups_as_features: bool = False
    ) -> DatasetSpec:
        """Return the ``DatasetSpec`` that prepares the generated table for regression or classification."""
        return DatasetSpec(
            name,
            keys=("row_id",),
            label="positive" if binary else "label",
            groups=self.group_columns,
            features=("features", *self.group_columns),
            groups_as_features=groups_as_features,
            classes=(False, True) if binary else None,
            detect_classes=False,
        )


def _sample_group_offsets(spec: SyntheticSpec, rng: random.Random) -> list[int]:
    """Sample each group's start offset. Groups get the minimum size plus a random share of the remaining rows."""
    num_groups = rng.randint(
        spec.min_groups, min(spec.max_groups, spec.rows // spec.min_group_size)
    )
    remaining_rows = spec.rows - num_groups * spec.min_group_size
    split_points = [
        0,
        *sorted(rng.randint(0, remaining_rows) for _ in range(num_groups - 1)),
    ]
    return [
        split_point + index * spec.min_group_size
        for index, split_point in enumerate(split_points)
    ]


def _build_group_params_column(spec: SyntheticSpec, rng: random.Random) -> Column:
    """Build a struct column that maps ``row_id`` to its group's name, feature means, coefficients and intercept."""

    def to_sql_array(values: list[float]) -> str:
        return f"array({', '.join(f'{value!r}D' for value in values)})"

    branches = []
    for group_no, offset in enumerate(_sample_group_offsets(spec, rng), start=1):
        means = to_sql_array(
            [
                rng.uniform(-spec.mean_range, spec.mean_range)
                for _ in range(spec.features)
            ]
        )
        coefficients = to_sql_array([rng.gauss(0, 1) for _ in range(spec.features)])
        branches.append(
            f"WHEN row_id >= {offset} THEN named_struct('name', 'Subgroup {group_no}', 'means', {means}, "
            f"'coefficients', {coefficients}, 'intercept', {rng.gauss(0, spec.intercept_scale)!r}D)"
        )
    return F.expr(f"CASE {' '.join(reversed(branches))} END")


def generate_table(spark: SparkSession, spec: SyntheticSpec) -> DataFrame:
    """Generate a DataFrame of ``row_id``, the group columns, ``features``, ``label`` and ``positive`` (label > 0)."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        spec.rows * spec.features // _VALUES_PER_TASK,
    )
    df = spark.range(0, spec.rows, numPartitions=num_partitions).toDF("row_id")
    row_id, labels = F.col("row_id"), []

    def sample_deviation(seed: str, index: int) -> Column:
        if index < spec.features - spec.uniform_features:
            return spec.spread * draws.normal(f"{seed}:{index}", row_id)
        return spec.spread * (2 * draws.uniform(f"{seed}:{index}", row_id) - 1)

    for name in spec.group_columns:
        seed, group_params = f"{spec.seed}:{name}", F.col(name)
        feature_cols = [
            F.get(f"{name}.means", index) + sample_deviation(seed, index)
            for index in range(spec.features)
        ]
        df = df.withColumn(name, _build_group_params_column(spec, random.Random(seed)))
        df = df.withColumn(f"{name}_features", F.array(*feature_cols))
        signal = group_params["intercept"] + dot(
            group_params["coefficients"], F.col(f"{name}_features"), spec.features
        )
        labels.append(signal + spec.noise * draws.normal(f"{seed}:noise", row_id))

    features = [
        sum(F.get(f"{name}_features", index) for name in spec.group_columns)
        / spec.group_types
        for index in range(spec.features)
    ]
    return df.select(
        "row_id",
        *[F.col(name)["name"].alias(name) for name in spec.group_columns],
        F.array(*features).alias("features"),
        (sum(labels) / spec.group_types).alias("label"),
    ).withColumn("positive", F.col("label") > 0)
