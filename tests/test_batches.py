"""Test that passes send blocks to Python in small Arrow batches, even when concurrent fits share a session."""

import threading
from concurrent.futures import ThreadPoolExecutor

from evenhand.learners import passes

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_batch_size_limit_persists_until_last_concurrent_pass_finishes(
    spark, monkeypatch
):
    first_df, second_df = (spark.createDataFrame([], passes._PARCELS) for _ in range(2))
    to_arrow = type(first_df).toArrow
    first_started = threading.Event()
    second_started = threading.Event()
    observed_limits = []

    def blocking_to_arrow(df):
        if df is first_df:
            first_started.set()
            assert second_started.wait(120)
        else:
            second_started.set()
            first_future.result(120)
        observed_limits.append(spark.conf.get(BATCH_BYTES, None))
        return to_arrow(df)

    original_limit = spark.conf.get(BATCH_BYTES, None)
    monkeypatch.setattr(type(first_df), "toArrow", blocking_to_arrow)
    with ThreadPoolExecutor(1) as pool:
        first_future = pool.submit(passes._collected, first_df)
        assert first_started.wait(120)
        passes._collected(second_df)
    assert observed_limits == [str(1 << 20)] * 2
    assert spark.conf.get(BATCH_BYTES, None) == original_limit
