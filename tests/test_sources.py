import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from evenhand import DatasetSpec, DatasetStore, prepare
from evenhand.queries import files, preparation
from evenhand.sources.csv_records import read_csv
from evenhand.sources.synthetic import SyntheticSpec, generate_table
from evenhand.sources.tables import read_table
from evenhand.sources.versions import VersionedOutput
from tests.helpers import as_pandas, assert_same_rows

SPEC = DatasetSpec(
    "people", keys=("id",), label="paid", groups=("team",), categorical=("grade",)
)


@pytest.fixture
def people(spark):
    return spark.range(12).selectExpr(
        "id", "concat('t', id % 2) AS team", "id % 3 * 5 AS grade", "id > 4 AS paid"
    )


def test_prepared_dataset_is_reused_only_for_same_source(spark, folder, tmp_path):
    accounts = pq.read_table(f"{folder}/card_accounts.parquet").drop_null()
    for name, row_count in (("first", 100), ("second", 50)):
        (tmp_path / name).mkdir()
        pq.write_table(
            accounts.slice(0, row_count), tmp_path / name / "card_accounts.parquet"
        )
    stored_count = preparation.reuse_prepared_dataset(
        spark, str(tmp_path / "first")
    ).count()
    # Corrupt the source file so that any further scan fails.
    (tmp_path / "first" / "card_accounts.parquet").write_text("no longer a table")
    assert (
        preparation.reuse_prepared_dataset(spark, str(tmp_path / "first")).count()
        == stored_count
        > 50
    )
    assert (
        preparation.reuse_prepared_dataset(spark, str(tmp_path / "second")).count()
        <= 50
    )


def test_reading_missing_output_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedOutput(spark, str(tmp_path / "absent")).current()


@pytest.mark.parametrize("separator", [",", ";"])
def test_read_csv_detects_separator(spark, tmp_path, separator):
    (tmp_path / "a.csv").write_text(
        'n|"wind (m.s)"|note\n1|2.5|"x|""y"""\n'.replace("|", separator)
    )
    assert read_csv(spark, str(tmp_path)).first().asDict() == {
        "n": 1,
        "wind (m.s)": 2.5,
        "note": f'x{separator}"y"',
    }


def test_stored_dataset_loads_without_source_and_is_never_overwritten(
    spark, tmp_path, people
):
    store = DatasetStore(spark, str(tmp_path))
    expected = prepare(people, SPEC)
    store.load_or_prepare(SPEC, lambda: people)
    with pytest.warns(UserWarning, match="stored already"):
        store.save(prepare(people.where("id > 2"), SPEC))
    stored = store.load_or_prepare(
        SPEC, lambda: pytest.fail("The source was read again.")
    )
    assert_same_rows(stored.rows, expected.rows, rtol=0)
    assert (stored.spec, stored.encoding, stored.classes) == (
        SPEC,
        expected.encoding,
        (False, True),
    )
    assert {tuple(row) for row in store.groups("people").collect()} == {
        ("team", f"t{n}", n, 6, 0.5) for n in (0, 1)
    }
    with pytest.raises(ValueError, match="different description"):
        store.load_or_prepare(
            DatasetSpec("people", "grade", ("team",), ("id",)), lambda: people
        )


def test_synthetic_uniform_features_stay_within_spread(spark):
    spec = SyntheticSpec(
        rows=600, features=2, uniform_features=1, mean_range=50, spread=3, seed=1
    )
    pdf = as_pandas(generate_table(spark, spec))
    for _, group in pdf.groupby("type_1"):
        normal_range, uniform_range = np.ptp(np.stack(group.features), axis=0)
        assert 4 < uniform_range < 6 < normal_range


def test_synthetic_groups_can_overlap_and_be_used_as_features(spark):
    spec = SyntheticSpec(
        rows=90,
        features=2,
        group_types=2,
        min_groups=3,
        max_groups=9,
        intercept_scale=2,
    )
    data = prepare(
        generate_table(spark, spec),
        spec.dataset("generated", binary=True, groups_as_features=True),
    )
    assert data.is_binary and data.encoding.width == 2 + 3 + 3
    assert [row["count"] for row in data.rows.groupBy("type_2").count().collect()] == [
        30,
        30,
        30,
    ]


def test_synthetic_spec_rejects_too_few_rows_for_groups():
    with pytest.raises(ValueError, match="can't fill"):
        SyntheticSpec(rows=59)
