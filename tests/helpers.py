"""Test helpers for comparing tables and inspecting query plans."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Table = DataFrame | pa.Table | pd.DataFrame


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if previous is None else spark.conf.set(name, previous)


def as_arrow(table: Table) -> pa.Table:
    if isinstance(table, DataFrame):
        return table.toArrow()
    return (
        pa.Table.from_pandas(table, preserve_index=False)
        if isinstance(table, pd.DataFrame)
        else table
    )


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(
    actual: Table, expected: Table, rtol: float = 1e-9, atol: float = 1e-12
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order. Null and NaN are distinct."""
    actual, expected = as_arrow(actual), as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalars = [field for field in actual.schema if not pa.types.is_nested(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalars, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            rtol,
            atol,
        )


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, rtol: float, atol: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"The nulls of {name} differ."
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"The lengths of {name} differ."
        _assert_same_values(name, actual.flatten(), expected.flatten(), rtol, atol)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), rtol, atol, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate losing an executor by dropping all cached blocks and shuffle outputs."""
    context = spark.sparkContext._jsc
    environment = context.sc().env()
    for rdd_id in context.getPersistentRDDs().keySet().toArray():
        environment.blockManager().master().removeRdd(rdd_id, True)
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by ``action``."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return len(context.statusTracker().getJobIdsForGroup(job_group))


def count_actions(spark: SparkSession, func: Callable[[], object]) -> int:
    """Return the number of queries executed by ``func``. A single query runs a job for each of its shuffles."""

    def get_last_execution_id() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .last()
            .executionId()
        )

    start_id = get_last_execution_id()
    func()
    return get_last_execution_id() - start_id - 1
