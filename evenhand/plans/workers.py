"""Reuse the Python workers started by DataFrame UDFs to run RDD functions.

An executor keeps one worker pool per environment, and idle workers retain their memory. Only DataFrame UDFs get
the simplified-traceback environment variable, so a job that uses both APIs would otherwise keep two workers per core.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import SparkSession

_TRACEBACKS_SETTING = "spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled"
_SIMPLIFIED_TRACEBACK_ENV = {"SPARK_SIMPLIFIED_TRACEBACK": "1"}

_lock = threading.Lock()
# Maps each SparkContext to its override's reference count and the original environment.
_active_overrides: dict[SparkContext, tuple[int, dict[str, str]]] = {}


@contextmanager
def shared_workers(spark: SparkSession) -> Iterator[None]:
    """Temporarily give new RDD functions the UDF environment. The last thread to exit restores the original."""
    sc = spark.sparkContext
    is_simplified = spark.conf.get(_TRACEBACKS_SETTING).lower() == "true"
    with _lock:
        ref_count, original_env = _active_overrides.get(sc) or (0, sc.environment)
        # Replace the dict instead of mutating it, because another thread may be reading it.
        sc.environment = (
            original_env | _SIMPLIFIED_TRACEBACK_ENV if is_simplified else original_env
        )
        _active_overrides[sc] = ref_count + 1, original_env
    try:
        yield
    finally:
        with _lock:
            ref_count, original_env = _active_overrides.pop(sc)
            if ref_count > 1:
                _active_overrides[sc] = ref_count - 1, original_env
            else:
                sc.environment = original_env
