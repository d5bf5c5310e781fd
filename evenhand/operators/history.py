"""Reports on training runs, built from a per-round error log and a table of run settings.

The log has one row per ``run_id``, ``split_name``, ``metric``, group and ``round_no``, with that round's
``round_error``. It may contain duplicates, missing rounds and null or non-finite values. A mixture samples
one of its rounds' models uniformly, so its error is the mean of their errors. The ``history`` and ``runs``
tables produced by this library can be passed to these reports directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.columns import is_finite, steady_sum
from evenhand.functions.losses import ZERO_ONE_LOSS, is_rate_metric
from evenhand.operators.frontier import X, Y, number_frontier
from evenhand.operators.groups import GROUP_KEYS, is_population
from evenhand.operators.splits import TRAIN, VALIDATION
from evenhand.plans.bounded import small_row_limit
from evenhand.plans.joins import lookup_join
from evenhand.plans.running import running_sums

METRIC_KEYS = ("run_id", "split_name", "metric")
SERIES_KEYS = (*METRIC_KEYS, *GROUP_KEYS)
# Feasibility tolerance: an error cap is satisfied if it is exceeded by at most this amount.
CAP_MARGIN = 0.001


def filter_finite_errors(log_df: DataFrame) -> DataFrame:
    """Keep rows with a finite error, selecting the series keys, round number and error."""
    return log_df.filter(is_finite(F.col("round_error"))).select(
        *SERIES_KEYS, "round_no", "round_error"
    )


def clean_log(log_df: DataFrame) -> DataFrame:
    """Drop rows without a finite error and deduplicate the rest."""
    return filter_finite_errors(log_df).distinct()


def mixture_curves(log_df: DataFrame) -> DataFrame:
    """Clean the log and add ``mixture_error``, each series' cumulative mean over ``rounds_counted`` rounds."""
    # After deduplication, the range of round numbers bounds the length of a series.
    min_round, max_round = log_df.agg(F.min("round_no"), F.max("round_no")).first()
    max_series_length = 0 if min_round is None else max_round - min_round + 1
    sum_exprs = {"rounds_counted": F.lit(1), "mixture_error": F.col("round_error")}
    if max_series_length <= small_row_limit(log_df.sparkSession):
        # collect_set still deduplicates map-side, and the window can reuse its shuffle.
        rounds = F.collect_set(F.struct("round_no", "round_error")).alias("rounds")
        clean_df = (
            filter_finite_errors(log_df)
            .groupBy(*SERIES_KEYS)
            .agg(rounds)
            .select(*SERIES_KEYS, F.inline("rounds"))
        )
    else:
        clean_df = clean_log(log_df)
    cumulative_df = running_sums(
        clean_df, SERIES_KEYS, "round_no", sum_exprs, max_series_length
    )
    return cumulative_df.withColumn(
        "mixture_error", F.col("mixture_error") / F.col("rounds_counted")
    )


def final_errors(clean_df: DataFrame) -> DataFrame:
    """Summarize each series in a cleaned log as of its last round."""
    return clean_df.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("rounds_counted"),
        F.max("round_no").alias("last_round"),
        F.min_by("round_error", "round_no").alias("first_error"),
        F.max_by("round_error", "round_no").alias("last_error"),
        (steady_sum(F.col("round_error")) / F.count("*")).alias("mixture_error"),
    )


def _population_value(name: str) -> Column:
    return F.max(F.when(is_population(), F.col(name)))


def _worst_group_value(name: str) -> Column:
    return F.max(F.when(~is_population(), F.col(name)))


def _fill_rate_population_values(
    metrics_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Use the population values of the 0/1 loss for rate metrics, and drop metrics with no group-level error."""
    metric = F.col("metric")
    window = Window.partitionBy(*keys)

    def fill_value(name: str) -> Column:
        zero_one_value = F.max(F.when(metric == ZERO_ONE_LOSS.name, F.col(name))).over(
            window
        )
        return F.when(is_rate_metric(metric), zero_one_value).otherwise(F.col(name))

    return metrics_df.withColumns(
        {name: fill_value(name) for name in value_cols}
    ).filter(F.col(Y).isNotNull())


def population_and_worst_errors(curves_df: DataFrame) -> DataFrame:
    """Return the population and worst-group ``mixture_error`` for each round and metric.

    Ties for the worst group are broken by group type and value, in ascending order.
    """
    worst_group = F.min(
        F.when(~is_population(), F.struct(-F.col("mixture_error"), *GROUP_KEYS))
    )
    return curves_df.groupBy(*METRIC_KEYS, "round_no").agg(
        _population_value("mixture_error").alias(X),
        _worst_group_value("mixture_error").alias(Y),
        worst_group["group_type"].alias("worst_group_type"),
        worst_group["group_value"].alias("worst_group_value"),
    )


def trajectories(curves_df: DataFrame) -> DataFrame:
    """Return the mixture's population and worst-group errors per round, from the output of :func:`mixture_curves`."""
    return _fill_rate_population_values(
        population_and_worst_errors(curves_df),
        ["run_id", "split_name", "round_no"],
        [X],
    )


def summarize_final_errors(log_df: DataFrame) -> DataFrame:
    """Return the final population and worst-group errors for each run, split and metric with group-level data."""
    metrics_df = (
        final_errors(clean_log(log_df))
        .groupBy(*METRIC_KEYS)
        .agg(
            _worst_group_value("last_round").alias("rounds_used"),
            _population_value("first_error").alias("first_population_error"),
            _population_value("mixture_error").alias(X),
            _worst_group_value("mixture_error").alias(Y),
        )
    )
    return _fill_rate_population_values(
        metrics_df, ["run_id", "split_name"], ["first_population_error", X]
    )


def _filter_by_runs(log_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join the log to ``keys_df`` so that only matching rows are aggregated."""
    return lookup_join(log_df, keys_df, keys_df.columns, "left_semi")


def summarize_runs(runs_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return one row per run with its training loss summary and whether its error cap was ``infeasible``."""
    metrics = F.array("loss", F.when(is_rate_metric(F.col("loss")), ZERO_ONE_LOSS.name))
    train_log_df = _filter_by_runs(
        log_df.filter(F.col("split_name") == TRAIN),
        runs_df.select("run_id", F.explode(metrics).alias("metric")),
    )
    summary_df = summarize_final_errors(train_log_df).withColumnRenamed(
        "metric", "loss"
    )
    can_check_cap = F.col("relaxed") & is_finite(F.col("gamma")) & is_finite(F.col(Y))
    return (
        runs_df.select("run_id", "loss", "relaxed", "gamma")
        .join(summary_df, ["run_id", "loss"], "left")
        .select(
            "run_id",
            "rounds_used",
            "first_population_error",
            F.col(X).alias("final_population_error"),
            Y,
            F.when(can_check_cap, F.col(Y) > F.col("gamma") + CAP_MARGIN).alias(
                "infeasible"
            ),
        )
    )


def cap_grids(runs_df: DataFrame, log_df: DataFrame, steps: int) -> DataFrame:
    """Derive the useful range of error caps from each sweep's bounding run and split it into ``steps`` equal steps.

    Caps below the final worst-group error are infeasible, except for rates without ``equal_error``, which can reach 0.
    Caps above the worst-group error at the lowest population error have no effect.
    """
    bounding_runs_df = runs_df.filter(
        F.col("sweep_id").isNotNull() & ~F.col("relaxed").eqNullSafe(True)
    ).select(
        "run_id", "loss", F.col("equal_error").eqNullSafe(True).alias("equal_error")
    )
    is_rate = is_rate_metric(F.col("loss"))
    target_metric = F.when(is_population() & is_rate, ZERO_ONE_LOSS.name).otherwise(
        F.col("loss")
    )
    train_log_df = lookup_join(
        log_df.filter(F.col("split_name") == TRAIN), bounding_runs_df, ["run_id"]
    )
    curves_df = mixture_curves(train_log_df.filter(F.col("metric") == target_metric))

    # Grouping sets produce both per-round rows and per-series rows (null round_no) in one aggregation.
    is_valid_round = (
        F.col("round_no").isNotNull() & F.col(X).isNotNull() & F.col(Y).isNotNull()
    )
    bounds_df = (
        curves_df.groupingSets(
            [["run_id", "round_no"], ["run_id", *GROUP_KEYS]],
            "run_id",
            "round_no",
            *GROUP_KEYS,
        )
        .agg(
            _population_value("mixture_error").alias(X),
            _worst_group_value("mixture_error").alias(Y),
            F.max_by(
                F.when(~is_population(), F.col("mixture_error")), "rounds_counted"
            ).alias("final_error"),
        )
        .groupBy("run_id")
        .agg(
            F.min(F.when(is_valid_round, F.struct(X, Y)))[Y].alias("gamma_high"),
            F.max(F.when(F.col("round_no").isNull(), F.col("final_error"))).alias(
                "reached"
            ),
        )
        .filter(F.col("gamma_high").isNotNull())
    )
    gamma_low = F.col("gamma_low")
    gamma_range = F.col("gamma_high") - F.col("gamma_low")
    last_step = F.when(F.col("equal_error") | (gamma_range <= 0), 0).otherwise(steps)
    return (
        lookup_join(bounds_df, bounding_runs_df, ["run_id"])
        .withColumn(
            "gamma_low",
            F.when(is_rate & ~F.col("equal_error"), 0.0).otherwise(F.col("reached")),
        )
        .select(
            "run_id",
            F.explode(F.sequence(F.lit(0), last_step)).alias("step_no"),
            "gamma_low",
            "gamma_high",
        )
        .withColumn("gamma", gamma_low + F.col("step_no") * gamma_range / steps)
    )


def cap_tradeoffs(runs_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the final errors of each capped run in a sweep, by split and metric."""
    capped_df = runs_df.filter(F.col("sweep_id").isNotNull() & F.col("relaxed")).select(
        "run_id", "sweep_id", "gamma"
    )
    summary_df = summarize_final_errors(
        _filter_by_runs(log_df, capped_df.select("run_id"))
    )
    return summary_df.join(capped_df, "run_id").select(
        "sweep_id", *METRIC_KEYS, "gamma", X, Y
    )


def sweep_frontiers(tradeoffs_df: DataFrame) -> DataFrame:
    """Return the Pareto frontier per sweep, split and metric. Duplicate points keep the lowest ``run_id``."""
    keys = ["sweep_id", "split_name", "metric"]
    points_df = tradeoffs_df.groupBy(*keys, X, Y).agg(F.min("run_id").alias("run_id"))
    return number_frontier(points_df, keys).select(*keys, "vertex_no", "run_id", X, Y)


def validation_gaps(runs_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return validation loss minus training loss per run and group, over the rounds logged for both splits."""

    def error_for_split(split: str) -> Column:
        return F.max(F.when(F.col("split_name") == split, F.col("round_error"))).alias(
            split
        )

    return (
        _filter_by_runs(
            filter_finite_errors(log_df),
            runs_df.select("run_id", F.col("loss").alias("metric")),
        )
        .groupBy("run_id", "metric", *GROUP_KEYS, "round_no")
        .agg(error_for_split(TRAIN), error_for_split(VALIDATION))
        .dropna(subset=[TRAIN, VALIDATION])
        .groupBy("run_id", "metric", *GROUP_KEYS)
        .agg(
            F.count("*").alias("rounds_counted"),
            F.avg(TRAIN).alias("train_error"),
            F.avg(VALIDATION).alias("validation_error"),
        )
        .withColumn("gap", F.col("validation_error") - F.col("train_error"))
        .drop("metric")
    )
