"""Global ranks and cumulative sizes over a table, without a single-partition sort."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenhand.llm.frames import nested_literal, count_below, shuffle_partitions

RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class RangePrefixSums:
    """Cumulative row counts and sizes before each ``key`` range of a table. The last entries are the totals.

    Range bounds come from approximate quantiles and only partition the work; the sums are exact. The number of
    ranges scales with the session's shuffle partitions, not with the data size.
    """

    bounds: list[int]
    rows_before: list[int]
    size_before: list[int]

    @classmethod
    def of(cls, df: DataFrame) -> RangePrefixSums:
        """Compute the prefix sums of a table with the bigint columns ``key`` and ``size``."""
        n_ranges = RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession)
        probabilities = [index / n_ranges for index in range(1, n_ranges)]
        bounds = sorted(
            {
                int(bound)
                for bound in df.approxQuantile("key", probabilities, 0.25 / n_ranges)
            }
        )
        range_stats = (
            df.groupBy(_range_of_key(bounds)).agg(F.count("*"), F.sum("size")).collect()
        )
        totals = {index: (n_rows, size) for index, n_rows, size in range_stats}
        row_counts, sizes = zip(
            *(totals.get(index, (0, 0)) for index in range(len(bounds) + 1))
        )
        return cls(bounds, [0, *accumulate(row_counts)], [0, *accumulate(sizes)])

    def number(self, df: DataFrame, *tie_breakers: str | Column) -> DataFrame:
        """Add ``rank`` and ``offset``: the count and total size of all preceding rows.

        Rows are ordered by key, size and ``tie_breakers``. The output partitions follow the same order, so files
        written from them cover disjoint key ranges.
        """
        n_tasks = min(shuffle_partitions(df.sparkSession), len(self.bounds) + 1)
        window = Window.partitionBy("task", "range").orderBy(
            "key", "size", *tie_breakers
        )
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        rank = (
            nested_literal(self.rows_before, "array<long>")[F.col("range")]
            + F.row_number().over(running_window)
            - 1
        )
        offset = (
            nested_literal(self.size_before, "array<long>")[F.col("range")]
            + F.sum("size").over(running_window)
            - F.col("size")
        )
        return (
            df.withColumn("range", _range_of_key(self.bounds))
            .withColumn(
                "task",
                nested_literal(self._tasks(n_tasks), "array<int>")[F.col("range")],
            )
            .repartitionById(n_tasks, "task")
            .withColumns({"rank": rank, "offset": offset})
            .drop("range", "task")
        )

    def _tasks(self, n_tasks: int) -> list[int]:
        """Assign each range to a task. To within one range, no task exceeds twice the average row count or size."""
        midpoints = zip(
            _midpoint_fractions(self.rows_before), _midpoint_fractions(self.size_before)
        )
        return [
            min(int((row_frac + size_frac) / 2 * n_tasks), n_tasks - 1)
            for row_frac, size_frac in midpoints
        ]


def _midpoint_fractions(prefix_sums: list[int]) -> list[float]:
    return [
        (start + end) / 2 / max(prefix_sums[-1], 1)
        for start, end in pairwise(prefix_sums)
    ]


def _range_of_key(bounds: list[int]) -> Column:
    return count_below(nested_literal(bounds, "array<long>"), len(bounds), F.col("key"))
