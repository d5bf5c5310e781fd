"""Distribute exact block quotas across shards as a uniform random shuffle would, without a global shuffle.

The root of a binary tree holds every source's quota, and the leaves are the shards. Each node allocates the left
half of its shards their exact share of its blocks by sampling without replacement (a multivariate hypergeometric
draw). All logic is built from Spark expressions, and each draw is derived from a hash of the seed and the node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.draws import uniform
from evenhand.llm.frames import let

LEVELS_PER_STAGE = 6
# A prime larger than any quota, so multiplying by it modulo a quota is always a permutation.
_PRIME = 2**61 - 1


def assign_blocks_to_shards(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Return one (``source_number``, ``block``, ``shard``) row per block, from 0 to each source's ``quota`` - 1.

    ``sources`` must be numbered consecutively from 0. Block counts differ by at most one between shards.
    """
    quotas = F.sort_array(F.collect_list(F.struct("source_number", "quota")))["quota"]
    root_ranges = F.transform(
        quotas, lambda quota: _draw_range(quota, F.lit(0).cast("long"), quota)
    )
    nodes = sources.agg(
        F.lit(0).alias("shard"),
        F.lit(n_shards).alias("n_shards"),
        root_ranges.alias("claims"),
    )

    n_left = F.shiftright("n_shards", 1)
    total = F.aggregate(
        "claims.count", F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    n_draws = F.floor(total.cast("decimal(20)") * n_left / F.col("n_shards")).cast(
        "long"
    )
    left_counts = _multivariate_draw(
        F.col("claims.count"),
        total,
        n_draws,
        F.xxhash64(F.lit(seed), "shard", "n_shards"),
    )
    left_ranges = F.zip_with(
        "claims",
        "left",
        lambda parent, count: _draw_range(parent.quota, parent["first"], count),
    )
    right_ranges = F.zip_with(
        "claims",
        "left",
        lambda parent, count: _draw_range(
            parent.quota, parent["first"] + count, parent["count"] - count
        ),
    )
    children = F.array(
        _node(F.col("shard"), n_left, left_ranges),
        _node(F.col("shard") + n_left, F.col("n_shards") - n_left, right_ranges),
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("left", left_counts)
            .select(F.inline(children))
            .filter("n_shards > 0")
        )
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                sources.sparkSession.sparkContext.defaultParallelism, "shard"
            )

    offset = F.xxhash64(F.lit(seed), "source_number")
    block = F.pmod(
        F.col("draw").cast("decimal(18)") * _PRIME + offset, F.col("quota")
    ).cast("long")
    return (
        nodes.select("shard", F.posexplode("claims").alias("source_number", "claim"))
        .filter("claim.count > 0")
        .selectExpr(
            "*",
            "claim.quota",
            "explode(sequence(claim.first, claim.first + claim.count - 1)) AS draw",
        )
        .select("source_number", block.alias("block"), "shard")
    )


def hypergeometric(
    total: Column, n_successes: Column, n_draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``n_draws`` draws without replacement, deterministically for a given ``key``.

    The population has ``total`` items, of which ``n_successes`` are successes. Sampling uses the Gumbel-max trick:
    a single pass selects the outcome with the highest log probability plus Gumbel noise. Outcomes more than
    ``5 * sqrt(min(n_successes, n_draws))`` from the mean are skipped, as their combined probability is below 1e-21.
    """
    mean = F.floor(n_successes.cast("double") * n_draws / F.greatest(total, F.lit(1)))
    radius = F.ceil(5 * F.sqrt(F.least(n_successes, n_draws))) + 1
    outcomes = F.sequence(
        F.greatest(mean - radius, n_successes + n_draws - total, F.lit(0)),
        F.least(mean + radius, n_successes, n_draws),
    )

    def make_state(log_odds: Column, score: Column, outcome: Column) -> Column:
        return F.struct(
            log_odds.alias("log_odds"), score.alias("score"), outcome.alias("outcome")
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        score = acc.log_odds - F.log(
            -F.log(uniform("hypergeometric", F.xxhash64(key, outcome)))
        )
        ratio = (
            (n_successes - outcome)
            / (outcome + 1)
            * (n_draws - outcome)
            / (total - n_successes - n_draws + outcome + 1)
        )
        best_outcome = F.when(score > acc.score, outcome).otherwise(acc.outcome)
        return make_state(
            acc.log_odds + F.log(ratio), F.greatest(score, acc.score), best_outcome
        )

    return F.aggregate(
        outcomes,
        make_state(F.lit(0.0), F.lit(float("-inf")), F.lit(0).cast("long")),
        update_state,
    ).outcome


def _multivariate_draw(
    counts: Column, total: Column, n_draws: Column, key: Column
) -> Column:
    """Draw a multivariate hypergeometric sample, conditioning each source's count on the preceding ones."""

    def make_state(total: Column, n_draws: Column, sample_counts: Column) -> Column:
        return F.struct(
            total.alias("total"), n_draws.alias("wanted"), sample_counts.alias("parts")
        )

    def update_state(acc: Column, count: Column) -> Column:
        draw = hypergeometric(
            acc.total, count, acc.wanted, F.xxhash64(key, F.size(acc.parts))
        )
        return let(
            draw,
            lambda n: make_state(
                acc.total - count, acc.wanted - n, F.concat(acc.parts, F.array(n))
            ),
        )

    return F.aggregate(
        counts, make_state(total, n_draws, F.array().cast("array<long>")), update_state
    ).parts


def _draw_range(quota: Column, start: Column, count: Column) -> Column:
    """Build a struct for the range of a source's draws assigned to a node: ``count`` draws from index ``start``."""
    return F.struct(quota.alias("quota"), start.alias("first"), count.alias("count"))


def _node(shard: Column, n_shards: Column, draw_ranges: Column) -> Column:
    return F.struct(
        shard.alias("shard"), n_shards.alias("n_shards"), draw_ranges.alias("claims")
    )
