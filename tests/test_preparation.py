from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from evenhand import DatasetSpec, prepare
from evenhand.operators import encoding, splits
from evenhand.operators.cleaning import union_tagged
from evenhand.operators.encoding import Encoding, fit_encoding, power_of_ten_divisors
from evenhand.operators.groups import list_groups
from evenhand.operators.labels import binarize, profile_labels
from evenhand.operators.splits import hold_out, sample_strata
from tests.helpers import assert_same_rows, get_query_plan

SPEC = DatasetSpec(
    "people", keys=("id",), label="paid", groups=("team.name",), categorical=("grade",)
)


@pytest.fixture
def people(spark):
    rows = [
        (1, "a", 10, "M", 1.5, "yes"),
        (2, "b@c", 2, "F", 2.5, "no"),
        (3, "a", 1, "F", 3.5, "no"),
    ]
    rows += [(4, "a", 1, "X", float("nan"), "maybe"), (5, None, 7, "M", 0.0, "no")]
    return spark.createDataFrame(
        rows, ["id", "team.name", "grade", "sex", "speed (m/s) `x`", "paid"]
    )


def collect_features(df):
    return [row.features for row in df.orderBy("id").collect()]


def test_prepare_infers_levels_and_classes_after_filtering(people):
    data = prepare(people, SPEC)
    assert data.encoding.names == [
        "grade=1",
        "grade=2",
        "grade=10",
        "sex=M",
        "speed (m/s) `x`",
    ]
    assert collect_features(data.rows) == [
        [0, 0, 1, 1, 1.5],
        [0, 1, 0, 0, 2.5],
        [1, 0, 0, 0, 3.5],
    ]
    assert data.classes == ("no", "yes")


def test_drop_groups_matches_as_strings_and_single_level_encodes_as_zero(people):
    spec = replace(
        SPEC,
        features=("sex",),
        drop_groups=("team.name@b@c", "grade@10"),
        classes=("no", "yes"),
    )
    assert collect_features(prepare(people, spec).rows) == [[0]]


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"features": ("sex", "height")}, "missing columns"),
        ({"drop_groups": ("shoe@9",)}, "missing columns"),
        ({"drop_groups": ("sex",)}, "column@value"),
        ({"groups": ()}, "needs a group"),
        ({"drop_incomplete": False}, "null, NaN or infinite"),
        ({"features": ("sex",)}, "neither a number nor two-valued"),
    ],
)
def test_prepare_rejects_invalid_spec(people, changes, message):
    with pytest.raises(ValueError, match=message):
        prepare(people, replace(SPEC, **changes))


def test_prepare_rejects_date_feature_and_reports_column_name(people):
    with pytest.raises(ValueError, match="'today' of type date"):
        prepare(people.withColumn("today", F.current_date()), SPEC)


def test_high_cardinality_column_is_one_hot_encoded(spark):
    df = spark.range(201).selectExpr("id", "lpad(id, 3, '0') AS code")
    encoder = Encoding.from_notes(
        fit_encoding(df.filter("id < 200"), ["code", "id"]).to_notes()
    )
    encoded_df = df.select(
        "id",
        encoder.features().alias("features"),
        encoder.unseen_count().alias("unseen"),
    )
    assert collect_features(encoded_df) == [
        [float(level == i) for level in range(200)] + [i] for i in range(201)
    ]
    assert [row.id for row in encoded_df.filter("unseen = 1").collect()] == [200]


def test_fit_encoding_rejects_too_many_levels(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_WIDTH", 5)
    with pytest.raises(ValueError, match="levels"):
        fit_encoding(spark.range(6), ["id"], categorical=["id"])


def test_divisors_round_max_absolute_values_down_to_powers_of_ten(spark):
    df = spark.createDataFrame(
        [([104997.88, -1000.0, 999.9999999999999, 0.08, 1e-7, 0.0, None],)],
        ["features"],
    )
    assert power_of_ten_divisors(df, 7) == (1e5, 1000, 100, 0.01, 1e-7, 1, 1)


def test_scaling_is_fitted_on_training_split_only(spark):
    df = spark.createDataFrame(
        [(1, "a", 50.0, 1.0), (2, "a", 7000.0, 2.0)], ["id", "team", "x", "y"]
    )
    data = prepare(df, DatasetSpec("scales", "y", ("team",), ("id",)))
    split_data = replace(
        data,
        rows=data.rows.withColumn(
            "split_name", F.expr("IF(id = 1, 'train', 'validation')")
        ),
    )
    assert collect_features(split_data.rescaled().rows) == [[5.0], [700.0]]


@pytest.mark.parametrize("values", [("no", "yes"), (-1, 1), (2, 10), (False, True)])
def test_binarize_maps_greater_label_to_one(spark, values):
    df = binarize(
        spark.createDataFrame([(value,) for value in (*values, None)], ["y"]), "y"
    )
    assert dict(df.collect()) == {values[0]: 0, values[1]: 1, None: None}


def test_binarize_warns_on_non_binary_label(spark):
    with pytest.warns(UserWarning, match="two values"):
        assert binarize(spark.range(3), "id").filter("label IS NULL").count() == 3


@pytest.mark.parametrize(
    ("labels", "profile"),
    [
        ([None, float("inf")], (0, False, None, None, None)),
        ([0.0, -0.0], (2, False, 0, 0, None)),
    ],
)
def test_label_profile_without_usable_range(spark, labels, profile):
    assert (
        tuple(
            profile_labels(
                spark.createDataFrame([(y,) for y in labels], "y double"), "y"
            ).first()
        )
        == profile
    )


def test_estimate_levels_distinguishes_nulls_from_empty_strings(spark):
    df = spark.createDataFrame([(None, "")] * 3, "nothing string, blank string")
    assert {tuple(row) for row in encoding.estimate_levels(df).collect()} == {
        ("nothing", 3, 0),
        ("blank", 0, 1),
    }


def test_union_tagged_keeps_duplicates_and_fills_missing_columns(spark):
    union_df = union_tagged(
        {"a": spark.range(1), "b": spark.range(2).selectExpr("7 AS extra", "0L AS id")},
        "origin",
    )
    assert [tuple(row) for row in union_df.collect()] == [
        ("a", 0, None),
        ("b", 0, 7),
        ("b", 0, 7),
    ]


def test_groups_are_numbered_by_first_appearance(spark, either_way):
    df = spark.range(40).selectExpr(
        "id DIV 10 AS file", "id % 10 AS line", "(9 - id % 10) * 11 AS team"
    )
    groups = list_groups(df, ["team"], ["file", "line"]).orderBy("group_id").collect()
    assert [tuple(group) for group in groups] == [
        ("team", str((9 - n) * 11), n, 4, 0.1) for n in range(10)
    ]


@pytest.fixture
def strata(spark):
    return spark.createDataFrame(
        enumerate(["a"] * 10 + [None] * 7 + ["c"] * 2 + ["d"]), ["id", "team"]
    )


def test_holdout_warning_lists_all_groups_without_training_rows(either_way, spark):
    with pytest.warns(UserWarning, match="30 group") as caught:
        hold_out(
            spark.range(40).selectExpr("id", "least(id, 30) AS team"),
            ["id"],
            0.25,
            seed=1,
            strata=["team"],
        )
    assert sorted(
        row.team for row in caught.pop(UserWarning).message.groups.collect()
    ) == list(range(30))


def test_stratified_holdout_is_exact_and_warns_on_group_without_training_rows(
    either_way, strata
):
    with pytest.warns(UserWarning, match="without training rows.*'d'"):
        split_df = hold_out(strata, ["id"], 0.25, seed=1, strata=["team"])
    validation_counts_df = (
        split_df.filter("split_name = 'validation'").groupBy("team").count()
    )
    assert split_df.count() == 20 and dict(validation_counts_df.collect()) == {
        "a": 3,
        None: 2,
        "c": 1,
        "d": 1,
    }


def test_holdout_depends_on_seed_not_partitioning_and_avoids_shuffle(spark, either_way):
    df = spark.range(50_000)
    split_df = hold_out(df, ["id"], 0.3, seed=1)
    assert split_df.filter("split_name = 'validation'").count() == 15_000
    assert_same_rows(split_df, hold_out(df.repartition(7), ["id"], 0.3, seed=1))
    assert split_df.exceptAll(hold_out(df, ["id"], 0.3, seed=2)).count() > 15_000
    assert "Exchange" not in get_query_plan(split_df)


def test_holdout_splits_rows_sharing_a_hot_key(spark, either_way, monkeypatch):
    monkeypatch.setattr(splits, "_COPIES_PER_TASK", 64)
    df = spark.range(1000).selectExpr("IF(id < 900, 0, id) AS key", "id % 2 AS payload")
    split_df = hold_out(df, ["key"], 0.25, seed=1)
    assert dict(split_df.groupBy("split_name").count().collect()) == {
        "train": 750,
        "validation": 250,
    }
    assert_same_rows(split_df.select("key", "payload"), df)


def test_holdout_of_empty_dataframe_is_empty(spark):
    assert hold_out(spark.range(0), ["id"], 0.25, seed=1).isEmpty()


def test_sample_strata_caps_rows_per_stratum(strata):
    sample_df = sample_strata(strata, ["id"], ["team"], size=3, seed=1)
    assert dict(sample_df.groupBy("team").count().collect()) == {
        "a": 3,
        None: 3,
        "c": 2,
        "d": 1,
    }
