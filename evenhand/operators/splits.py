"""Deterministic, exact-size stratified sampling without sorting the strata.

Each row gets a hash of the seed and its key (``_ticket``), and the rows with the lowest hashes are sampled. The cutoff
hash is found by counting rows per hash prefix, then extending the prefix for the few rows that share the boundary
prefix. Only counts are shuffled, so a stratum can be arbitrarily large.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.columns import columns
from evenhand.functions.draws import HASH_KEY_LENGTH, seeded_hash
from evenhand.plans.bounded import collect_if_small, materialize, small_row_limit
from evenhand.plans.joins import lookup_join
from evenhand.plans.running import running_sums

TRAIN = "train"
VALIDATION = "validation"

_DIGITS_PER_PASS = 3
_COPIES_PER_TASK = 100_000


class NoTrainingRowsWarning(UserWarning):
    """Some strata have no training rows. ``groups`` lists them all, as does the message if the list is small enough."""

    def __init__(self, groups: DataFrame, count: int) -> None:
        collected = collect_if_small(groups)
        details = (
            "see this warning's table" if collected is None else collected.to_pylist()
        )
        super().__init__(f"{count} group(s) are left without training rows: {details}.")
        self.groups = groups


def _with_sampling_hashes(
    rows: DataFrame, keys: Sequence[str], strata: Sequence[str], seed: int
) -> DataFrame:
    # Nulls compare equal inside a struct, which makes joins on the stratum null-safe.
    stratum = F.struct(*columns(strata) or [F.lit("all").alias("rows")])
    return rows.withColumns(
        {"_stratum": stratum, "_ticket": seeded_hash(seed, *columns(keys))}
    )


def _with_cutoffs(
    hashed_df: DataFrame, cutoffs: DataFrame, stratified: bool
) -> DataFrame:
    if stratified:
        return lookup_join(hashed_df, cutoffs, ["_stratum"])
    cutoff = cutoffs.first()
    fields = cutoffs.drop("_stratum").schema
    return hashed_df.withColumns(
        {
            field.name: F.lit(cutoff[field.name] if cutoff else None).cast(
                field.dataType
            )
            for field in fields
        }
    )


def _find_boundary_prefixes(counts: DataFrame) -> DataFrame:
    """Find the hash prefix at which each stratum reaches its quota, and the number of rows still needed from it."""
    preceding_count = F.sum("_holders").over(
        Window.partitionBy("_stratum").orderBy("_prefix")
    ) - F.col("_holders")
    remaining_df = counts.withColumn(
        "_remaining", F.col("_remaining") - preceding_count
    )
    return materialize(
        remaining_df.filter(F.col("_remaining").between(1, F.col("_holders")))
    )


def _find_cutoffs(
    hashed_df: DataFrame, quota: Callable[[Column], Column], stratified: bool
) -> DataFrame:
    """Find each stratum's cutoff hash (``_prefix``) and how many rows with that hash to sample (``_remaining``)."""

    def count_by_prefix(
        rows: DataFrame, prefix_length: int, *passthrough: str
    ) -> DataFrame:
        prefix = F.substring("_ticket", 1, prefix_length).alias("_prefix")
        return rows.groupBy("_stratum", *passthrough, prefix).agg(
            F.count("*").alias("_holders")
        )

    prefix_length = _DIGITS_PER_PASS
    cutoffs = _find_boundary_prefixes(
        count_by_prefix(hashed_df, prefix_length)
        .withColumn(
            "stratum_rows", F.sum("_holders").over(Window.partitionBy("_stratum"))
        )
        .withColumn(
            "drawn_rows",
            F.least("stratum_rows", quota(F.col("stratum_rows")).cast("long")),
        )
        .withColumn("_remaining", F.col("drawn_rows"))
    )
    while prefix_length < HASH_KEY_LENGTH:
        # Distinct hashes are uniformly distributed over the prefixes, and duplicates aggregate to a single count.
        oversized = cutoffs.filter(
            F.col("stratum_rows") / 16.0**prefix_length
            > small_row_limit(cutoffs.sparkSession)
        )
        prefix_length = (
            HASH_KEY_LENGTH if oversized.isEmpty() else prefix_length + _DIGITS_PER_PASS
        )
        candidates = _with_cutoffs(hashed_df, cutoffs, stratified).filter(
            F.col("_ticket").startswith(F.col("_prefix"))
        )
        cutoffs = _find_boundary_prefixes(
            count_by_prefix(
                candidates, prefix_length, "stratum_rows", "drawn_rows", "_remaining"
            )
        )
    return cutoffs


def _break_cutoff_ties(
    tied_df: DataFrame, names: Sequence[str], max_ties: int
) -> DataFrame:
    """Sample among rows tied at the cutoff by counting duplicates, splitting the counts and exploding them to rows."""
    duplicate_counts = tied_df.groupBy(
        "_stratum", "_remaining", F.struct(*columns(names)).alias("_row")
    ).count()
    remaining_quota = F.col("_remaining") - (F.col("_so_far") - F.col("count"))
    sampled_count = F.greatest(F.lit(0), F.least("count", remaining_quota))
    chunk_size = F.least(
        F.col("_copies") - F.col("_start"), F.lit(_COPIES_PER_TASK)
    ).cast("int")
    return (
        running_sums(
            duplicate_counts,
            ["_stratum"],
            "_row",
            {"_so_far": F.col("count")},
            longest=max_ties,
        )
        .withColumn("_drawn", sampled_count)
        .selectExpr(
            "_row", "stack(2, true, _drawn, false, count - _drawn) AS (drawn, _copies)"
        )
        .filter(F.col("_copies") > 0)
        .withColumn(
            "_start",
            F.explode(
                F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(_COPIES_PER_TASK))
            ),
        )
        .repartition(
            int(tied_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "_row",
            "_start",
        )
        .select("_row.*", F.explode(F.array_repeat("drawn", chunk_size)).alias("drawn"))
    )


def _mark_sampled_rows(
    rows: DataFrame,
    keys: Sequence[str],
    strata: Sequence[str],
    quota: Callable[[Column], Column],
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``stratum_rows``, ``drawn_rows`` and a ``drawn`` flag, along with per-stratum cutoffs."""
    hashed_df = _with_sampling_hashes(rows, keys, strata, seed)
    cutoffs = _find_cutoffs(hashed_df, quota, bool(strata))
    joined_df = _with_cutoffs(hashed_df, cutoffs, bool(strata))
    names = [*rows.columns, "stratum_rows", "drawn_rows"]
    output_cols = [
        *columns(names),
        (F.col("_ticket") <= F.col("_prefix")).alias("drawn"),
    ]
    needs_tiebreak = F.col("_remaining") < F.col("_holders")
    (max_ties,) = cutoffs.filter(needs_tiebreak).agg(F.max("_holders")).first()
    if max_ties is None:
        return joined_df.select(*output_cols), cutoffs
    is_tied = needs_tiebreak & (F.col("_ticket") == F.col("_prefix"))
    untied_df = joined_df.filter(~is_tied).select(*output_cols)
    return (
        untied_df.unionByName(
            _break_cutoff_ties(joined_df.filter(is_tied), names, max_ties)
        ),
        cutoffs,
    )


def hold_out(
    rows: DataFrame,
    keys: Sequence[str],
    test_size: float,
    seed: int,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Mark exactly ``ceil(test_size * n)`` of each stratum's n rows as validation rows.

    Adds ``split_name``, ``stratum_rows`` and ``validation_rows``. Without ``strata`` the whole table is one
    stratum. Strata left with no training rows are reported in a :class:`NoTrainingRowsWarning`.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie strictly between 0 and 1.")
    flagged_df, cutoffs = _mark_sampled_rows(
        rows, keys, strata, lambda size: F.ceil(size * test_size), seed
    )
    validation_only_strata = cutoffs.filter(
        F.col("drawn_rows") == F.col("stratum_rows")
    ).select("_stratum.*")
    if count := validation_only_strata.count():
        warnings.warn(
            NoTrainingRowsWarning(validation_only_strata, count), stacklevel=2
        )
    return (
        flagged_df.withColumn(
            "split_name", F.when(F.col("drawn"), VALIDATION).otherwise(TRAIN)
        )
        .withColumnRenamed("drawn_rows", "validation_rows")
        .drop("drawn")
    )


def sample_strata(
    rows: DataFrame, keys: Sequence[str], strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``size`` rows per stratum (all if it has fewer), adding ``stratum_rows`` and ``sample_rows``."""
    if size < 1:
        raise ValueError("A sample needs at least one row.")
    flagged_df, _ = _mark_sampled_rows(rows, keys, strata, lambda _: F.lit(size), seed)
    return (
        flagged_df.filter("drawn")
        .withColumnRenamed("drawn_rows", "sample_rows")
        .drop("drawn")
    )
