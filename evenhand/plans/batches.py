"""Limit the Arrow batch size when sending large rows to Python workers.

By default, Spark puts thousands of rows, often a whole partition, in one batch.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20

_lock = threading.Lock()
# Per session: the reference count of active overrides and the original config value.
_active_overrides: dict[SparkSession, tuple[int, str | None]] = {}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size. Threads share the setting, so only the last to exit restores it."""
    with _lock:
        ref_count, original_value = _active_overrides.get(spark) or (
            0,
            spark.conf.get(BATCH_BYTES_SETTING, None),
        )
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
        _active_overrides[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _lock:
            ref_count, original_value = _active_overrides.pop(spark)
            if ref_count > 1:
                _active_overrides[spark] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(BATCH_BYTES_SETTING)
            else:
                spark.conf.set(BATCH_BYTES_SETTING, original_value)
