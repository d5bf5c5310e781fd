import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from evenhand.functions import losses
from evenhand.functions.columns import steady_sum
from evenhand.operators import history
from evenhand.operators.audit import classify, group_errors
from evenhand.queries import audits
from tests.brute_force import on_frontier
from tests.helpers import assert_same_rows, get_query_plan


def test_losses_match_hand_computed_values(spark):
    rows = [
        ("A", 0, 0.2),
        ("A", 0, 0.7),
        ("A", 1, 0.9),
        ("A", 1, 0.5),
        ("B", 0, 0.1),
        ("B", 1, 0.4),
        ("B", 1, 0.8),
    ]
    scored = classify(
        spark.createDataFrame(
            [*rows, ("C", 1, 0.6)], ["team", "outcome", "probability"]
        ),
        "outcome",
    )
    columns = ["team", *(loss.column for loss in losses.CLASSIFICATION_LOSSES)]
    expected = [
        ("A", 0.5, 0.5, 0.5, 0.556406, 0.601986, 0.346574),
        ("B", 0.333333, 0.0, 0.5, 0.414932, 0.0, 0.458145),
        ("C", 0.0, None, 0.0, 0.510826, None, 0.0),
    ]
    errors = group_errors(scored, ["team"], losses.CLASSIFICATION_LOSSES).select(
        *columns
    )
    assert_same_rows(errors, pd.DataFrame(expected, columns=columns), atol=1e-6)


def test_log_loss_is_finite_at_probability_bounds_and_propagates_null(spark):
    rows = [(1, 0), (0, 1), (1, None)]
    loss_exprs = [
        losses.log_loss(F.lit(label), F.lit(probability).cast("double"))
        for label, probability in rows
    ]
    assert list(spark.range(1).select(*loss_exprs).first()) == [
        pytest.approx(34.538776),
        pytest.approx(34.539576),
        None,
    ]


def test_steady_sum_is_deterministic_across_partition_counts(spark):
    df = spark.range(20_000).select((-F.log(F.rand(1))).alias("x"))
    assert (
        len(
            {
                df.repartition(n_partitions).agg(steady_sum(F.col("x"))).first()[0]
                for n_partitions in (1, 3, 7)
            }
        )
        == 1
    )


def test_full_audit_uses_single_scan_with_column_pruning_and_predicate_pushdown(
    spark, folder
):
    plan = get_query_plan(audits.audit_all_groups(spark, folder))
    assert (
        plan.count("ReadSchema") == 1
        and "In(outcome" in plan
        and "scored_at" not in plan
    )


def test_history_reports_handle_empty_error_log(spark, folder):
    runs, round_errors = (
        spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("run_settings", "round_errors")
    )
    round_errors = round_errors.limit(0)
    assert history.cap_grids(runs, round_errors, 5).isEmpty()
    assert history.sweep_frontiers(history.cap_tradeoffs(runs, round_errors)).isEmpty()
    assert (
        history.summarize_runs(runs, round_errors).where("rounds_used IS NULL").count()
        == runs.count()
    )
