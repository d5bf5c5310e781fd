"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Adding and then subtracting this offset rounds a double to a multiple of roughly 1e-6.
_ROUNDING_OFFSET = 2.0**32


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier so that dots, spaces and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Reference columns by their literal names."""
    return [column(name) for name in names]


def with_positional_names(df: DataFrame, num_cols: int) -> DataFrame:
    """Rename the first ``num_cols`` columns by position, since ``mapInArrow`` doesn't support dots in names."""
    return df.toDF(
        *(f"column{index}" for index in range(num_cols)), *df.columns[num_cols:]
    )


def is_finite(value: Column) -> Column:
    """Check whether a double is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < float("inf")


def steady_sum(value: Column) -> Column:
    """Sum doubles so that, in practice, the result is independent of row order.

    Reports break ties between equal errors, so two groups with the same rows must get bit-identical sums.
    The high-order parts of the values sum exactly, and the rounding error from summing the residuals
    is far below the result's least significant bit.
    """
    high_part = (value + _ROUNDING_OFFSET) - _ROUNDING_OFFSET
    return F.sum(high_part) + F.sum(value - high_part)
