from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from evenhand.plans import bounded
from evenhand.plans.joins import lookup_join, cross_join_items
from evenhand.plans.running import running_sums
from evenhand.plans.workspace import (
    SHARED_FOLDER_SETTING,
    new_folder,
    get_shared_folder,
)
from tests.helpers import assert_same_rows, get_query_plan, setting


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some have a null key."""
    return spark.range(90).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 11 > 0 THEN id % 11 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_standard_join(spark, either_way, skewed, how):
    lookup_df = spark.range(8).selectExpr("id AS key", "id * 10 AS value")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_small_lookup_is_broadcast_without_shuffle(spark, skewed):
    plan = get_query_plan(lookup_join(skewed, spark.range(8).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_shuffles_only_non_skewed_keys(spark, nothing_is_small, skewed):
    plan = get_query_plan(lookup_join(skewed, spark.range(8).toDF("key"), ["key"]))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin LeftAnti" in plan


def test_collect_if_small_checks_byte_limit_before_collecting_wide_rows(
    spark, monkeypatch
):
    wide_df = spark.range(50).selectExpr(
        "id", "array(named_struct('weights', sequence(1, 500), 'name', 'a')) AS layers"
    )
    collected = []
    original_to_arrow = type(wide_df).toArrow
    monkeypatch.setattr(
        type(wide_df),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    assert bounded.collect_if_small(wide_df, max_bytes=100_000) is None
    assert sum(table.nbytes for table in collected) < 2000
    assert bounded.collect_if_small(wide_df, max_bytes=300_000).equals(
        original_to_arrow(wide_df)
    )


def test_materialize_evaluates_large_dataframe_once(spark, nothing_is_small):
    rows_seen = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_seen.add(len(batch))
            yield batch

    assert (
        bounded.materialize(spark.range(40).mapInArrow(count_rows, "id long")).count()
        == rows_seen.value
        == 40
    )


def test_hot_key_broadcast_respects_byte_limit(spark, skewed, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_SMALL_BYTES", 1500)
    lookup_df = spark.range(8).selectExpr("id AS key", "repeat('x', 600) AS value")
    broadcast_row_counts = []
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or df.hint("broadcast"),
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"]), skewed.join(lookup_df, "key")
    )
    assert max(broadcast_row_counts) == 2


def test_cross_join_broadcasts_megabytes_of_items_without_shuffle(spark, skewed):
    joined_df = cross_join_items(
        skewed,
        spark.range(300).selectExpr(
            "id AS item", "array_repeat(id / 3, 1000) AS numbers"
        ),
    )
    assert "hashpartitioning" not in get_query_plan(
        joined_df
    ) and "BroadcastHashJoin" in get_query_plan(joined_df)
    assert (
        joined_df.filter("numbers[999] = item / 3")
        .select("id", "item")
        .distinct()
        .count()
        == joined_df.count()
        == 90 * 300
    )


def test_large_cross_join_spreads_duplicate_rows_across_partitions(
    spark, nothing_is_small
):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = cross_join_items(
            spark.range(0, 64, 1, 16).selectExpr("1 AS same"), spark.range(5)
        )
        assert joined_df.select(F.spark_partition_id()).distinct().count() > 2


@pytest.mark.parametrize("item_count", [0, 5])
def test_cross_join_pairs_every_row_with_every_item(
    spark, either_way, skewed, item_count
):
    items_df = spark.range(item_count).selectExpr(
        "id AS item", "array(id / 3, double('nan')) AS numbers"
    )
    joined_df = cross_join_items(skewed, items_df)
    expected = [
        (*row, *item) for row, item in product(skewed.collect(), items_df.collect())
    ]
    assert_same_rows(
        joined_df,
        spark.createDataFrame(
            expected, "id long, key long, item long, numbers array<double>"
        ),
    )
    assert "Cartesian" not in get_query_plan(
        joined_df
    ) and "NestedLoop" not in get_query_plan(joined_df)


def test_running_sums_match_window_functions(either_way, skewed):
    sums_df = running_sums(
        skewed, ["key"], "id", {"rank": F.lit(1), "total": F.col("id") / 4}, longest=90
    )
    window = "OVER (PARTITION BY key ORDER BY id)"
    assert_same_rows(
        sums_df,
        skewed.selectExpr(
            "*", f"count(*) {window} AS rank", f"sum(id / 4) {window} AS total"
        ),
    )


def test_scratch_folders_are_unique_and_under_configured_shared_folder(spark):
    assert new_folder(spark, "a").startswith(spark.conf.get(SHARED_FOLDER_SETTING))
    assert new_folder(spark, "a") != new_folder(spark, "a")


def test_cluster_requires_shared_folder_setting():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)
