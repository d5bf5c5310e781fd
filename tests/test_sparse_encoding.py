from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenhand import DatasetSpec, DatasetStore, prepare
from evenhand.operators.prepare import encode_unlabelled
from evenhand.operators.sparse_encoding import Category
from evenhand.plans.bounded import SMALL_ROWS_SETTING
from evenhand.queries.datasets import SUBSCRIPTIONS
from evenhand.sources.tables import read_table
from tests.helpers import as_pandas, get_query_plan, setting


def as_matrix(df, sort_key, width):
    sorted_pdf = as_pandas(df.orderBy(sort_key))
    if "features" in sorted_pdf:
        return np.stack(sorted_pdf.features)
    matrix = np.zeros((len(sorted_pdf), width))
    for vector, positions, values in zip(
        matrix, sorted_pdf.feature_positions, sorted_pdf.feature_values
    ):
        assert (np.diff(positions) > 0).all() and values.all()
        vector[positions] = values
    return matrix


def test_sparse_vectors_and_encoding_entries_match_dense(spark, folder, either_way):
    calls_df = read_table(spark, folder, "bank_calls")
    spec = replace(SUBSCRIPTIONS, categorical=("call_day",))
    dense, sparse = (
        prepare(calls_df, replace(spec, sparse=is_sparse)).rescaled()
        for is_sparse in (False, True)
    )
    expected = as_matrix(dense.rows, "call_id", None)
    for df in (sparse.rows, encode_unlabelled(calls_df, sparse.encoding, ["call_id"])):
        matched_df = df.join(dense.rows, "call_id", "left_semi")
        np.testing.assert_array_equal(
            as_matrix(matched_df, "call_id", sparse.encoding.width), expected
        )
    entries_df = sparse.encoding.entries.select(
        "position", "source_column", "level"
    ).dropna(subset="position")
    assert (
        entries_df.orderBy("position").toArrow().to_pylist()
        == dense.encoding.to_notes()["positions"]
    )


def test_skewed_high_cardinality_levels_are_not_inlined_in_plan_or_metadata(
    spark, tmp_path
):
    ids_df = spark.range(0, 180_000, 1, 90)
    df = ids_df.selectExpr(
        "id", "1 AS team", "greatest(id - 60000, 0) * 7 AS code", "id AS y"
    )
    data = prepare(
        df, DatasetSpec("wide", "y", ("team",), ("id",), categorical=("code",))
    )
    assert data.is_sparse and len(get_query_plan(data.rows)) < 20_000
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_sizes = as_pandas(
            data.rows.selectExpr("spark_partition_id() AS task", "*")
        ).task.value_counts()
    assert len(partition_sizes) > 1 and partition_sizes.max() < 180_000 / 2

    stored = DatasetStore(spark, str(tmp_path)).save(data)
    assert (
        stored.encoding == data.encoding
        and stored.encoding.width == stored.encoding.entries.count() == 120_000
    )
    assert (
        stored.rows.where("feature_positions = array(greatest(id - 60000, 0))").count()
        == 180_000
    )
    assert max(path.stat().st_size for path in tmp_path.rglob("*.json")) < 20_000


@pytest.mark.parametrize("small_rows", ["100", "1"])
def test_encodes_interactions_arrays_constant_columns_and_unseen_levels(
    spark, tmp_path, small_rows
):
    schema = (
        "id long, team string, `a.b` string, n int, pair array<int>, same string, y int"
    )
    valid_rows = [
        (1, "t", "x", 10, [0, 2], "s", 1),
        (2, "t", "x", 9, [3, 0], "s", 2),
        (3, "t", 'y"', 9, [0, 0], "s", 3),
    ]
    df = spark.createDataFrame(
        [*valid_rows, (4, "t", "x", None, [1, 1], "s", 4)], schema
    )
    spec = DatasetSpec(
        "mixed",
        "y",
        ("team",),
        ("id",),
        ("same", "pair"),
        interactions=(("a.b",), ("n", "a.b")),
    )
    with setting(spark, SMALL_ROWS_SETTING, small_rows):
        store = DatasetStore(spark, str(tmp_path))
        store.save(prepare(df, spec))
        data = store.load_or_prepare(
            spec, lambda: pytest.fail("The source was read again.")
        )
        unseen_df = encode_unlabelled(
            df.where("id = 1").replace("x", "new"), data.encoding, ["id"]
        )
        assert as_matrix(unseen_df, "id", 8).tolist() == [[0, 0, 2, 0, 0, 0, 0, 0]]
    assert as_matrix(data.rows, "id", data.encoding.width).tolist() == [
        [0, 0, 2, 1, 0, 0, 0, 1],
        [0, 3, 0, 1, 0, 1, 0, 0],
        [0, 0, 0, 0, 1, 0, 1, 0],
    ]


def test_empty_table_encodes_to_no_rows(spark, folder):
    data = prepare(
        read_table(spark, folder, "bank_calls").limit(0),
        replace(SUBSCRIPTIONS, sparse=True),
    )
    assert (
        data.rescaled().rows.count() == 0
        and data.encoding.width == data.encoding.entries.count() == 15
    )


def test_plan_prunes_unused_level_join_and_avoids_higher_order_functions(
    spark, either_way
):
    df = spark.range(60).selectExpr(
        "id", "id % 2 AS team", "id % 7 AS code", "(id % 5 - 3) * 40 AS n", "id AS y"
    )
    data = prepare(
        df, DatasetSpec("wide", "y", ("team",), ("id",), interactions=(("code", "n"),))
    )
    rescaled = data.rescaled()
    from_vectors = replace(data, rows=data.rows.select("*")).rescaled()
    assert rescaled.encoding.divisors == from_vectors.encoding.divisors == (1, 100)
    assert sorted(rescaled.rows.collect()) == sorted(from_vectors.rows.collect())
    assert "Join" not in get_query_plan(rescaled.rows.groupBy("team").count())
    assert "lambda" not in get_query_plan(rescaled.rows)


def test_integer_interaction_level_matches_to_json(spark):
    df = spark.createDataFrame(
        [(1, -2), (None, 3), (2**62, None), (None, None)], "a long, b int"
    )
    pairs = df.select(
        Category(("a", "b"), False).level(df.schema), F.to_json(F.struct("a", "b"))
    ).collect()
    assert [level for level, _ in pairs] == [expected for _, expected in pairs]
