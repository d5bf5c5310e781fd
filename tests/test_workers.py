"""Test that a fit reuses one Python worker per core, regardless of the number of passes."""

import os
from contextlib import closing

import numpy as np
import pytest
from pyspark import RDD

from evenhand.learners import blocks, passes
from tests.helpers import setting

SIMPLIFIED_TRACEBACK_KEY = "spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled"


@pytest.mark.parametrize("short_tracebacks", ["true", "false"])
def test_long_fit_reuses_workers_from_first_pass(spark, monkeypatch, short_tracebacks):
    def get_parent_pid(_):
        return [np.array([os.getppid()])]

    monkeypatch.setattr(passes, "_FEW_PASSES", 1)
    df = spark.range(0, 1, 1, 1).selectExpr(
        "array(0) AS cells", "1D AS label", "1D AS mass", "array(1D) AS features"
    )
    original_env = dict(spark.sparkContext.environment)
    with (
        setting(spark, SIMPLIFIED_TRACEBACK_KEY, short_tracebacks),
        closing(passes.CachedRows(df, 1, blocks.DenseLayout((1,)))) as cached_rows,
    ):
        parent_pids = {
            cached_rows.total([get_parent_pid])[0][0].item() for _ in range(3)
        }
        assert isinstance(cached_rows._batches, RDD)
    assert len(parent_pids) == 1
    assert spark.sparkContext.environment == original_env
