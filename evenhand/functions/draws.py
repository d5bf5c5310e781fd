"""Deterministic random values derived from a seed and a row key.

Unlike ``rand``, the results are stable across repartitioning and task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_KEY_LENGTH = 32


def seeded_hash(seed: int, *keys: Column) -> Column:
    """Return the MD5 hex digest of ``seed:key``. Other systems can compute the same hash to reproduce a split."""
    return F.md5(
        F.concat_ws(":", F.lit(str(seed)), *[key.cast("string") for key in keys])
    )


def choice(num_choices: Column, seed: int, *keys: Column) -> Column:
    """Sample an integer uniformly from 0 to ``num_choices - 1``, inclusive."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), num_choices).cast("int")


def uniform(stream: str, key: Column) -> Column:
    """Sample uniformly from the open interval (0, 1). Different ``stream`` names give independent samples."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.xxhash64(F.lit(stream)), key), 12) + 0.5
    ) / 2.0**52


def normal(stream: str, key: Column) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(f"{stream}:radius", key)))
    return radius * F.cos(2 * math.pi * uniform(f"{stream}:angle", key))
