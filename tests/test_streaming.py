"""Test that streaming results match batch results regardless of arrival order or restarts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from evenhand import Linear, Logistic, RunSettings, prepare, train
from evenhand.functions.losses import SQUARED_LOSS
from evenhand.queries import datasets, streams, streams_sql
from evenhand.queries.outputs import OUTPUT_SETTING, get_state_folder
from evenhand.sources.tables import read_table, stream_table
from evenhand.sources.versions import Draft
from evenhand.streaming import runner
from evenhand.streaming.regression import StreamingRegression
from evenhand.streaming.runner import run_available_now, start
from evenhand.streaming.totals import StoredTotals
from tests.helpers import assert_same_rows, setting


def write_input_batch(rows: pa.Table, input_dir: Path, table_name: str) -> None:
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def run_and_crash_after_writing(action, monkeypatch) -> None:
    """Fail a stream after a micro-batch's output is written but before the batch is marked as committed."""

    def wrap_with_crash(write):
        def write_and_crash(*args):
            write(*args)
            raise RuntimeError("staged crash")

        return write_and_crash

    with monkeypatch.context() as patch, pytest.raises(Exception, match="staged crash"):
        patch.setattr(Draft, "commit", wrap_with_crash(Draft.commit))
        patch.setattr(
            StoredTotals, "_log_changes", wrap_with_crash(StoredTotals._log_changes)
        )
        action()


@pytest.mark.parametrize(
    ("job", "name", "redelivered"),
    [
        (streams.stream_group_audit, "predictions", True),
        (streams.stream_daily_worst_group, "predictions", True),
        (streams.stream_run_history, "round_errors", True),
        (streams.stream_score_mixture, "screenings", False),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_batch_after_late_rows_redelivery_and_crash(
    spark, folder, db, tmp_path, monkeypatch, job, name, redelivered
):
    rows = pq.read_table(f"{folder}/{name}.parquet")
    input_dir = tmp_path / "inbox"
    early_indices, late_indices = np.array_split(
        np.random.default_rng(0).permutation(len(rows)), 2
    )
    write_input_batch(
        pq.read_table(f"{folder}/saved_models.parquet"), input_dir, "saved_models"
    )
    with setting(spark, OUTPUT_SETTING, str(tmp_path / "output")):
        write_input_batch(rows.take(early_indices), input_dir, name)
        run_and_crash_after_writing(lambda: job(spark, str(input_dir)), monkeypatch)
        write_input_batch(
            rows if redelivered else rows.take(late_indices), input_dir, name
        )
        result_df = job(spark, str(input_dir))
    assert_same_rows(
        result_df, db.sql(getattr(streams_sql, job.__name__.upper())).to_arrow_table()
    )


def test_regression_ingests_new_groups_and_levels_without_rereading_files(
    spark, folder, tmp_path, monkeypatch
):
    rows = pq.read_table(f"{folder}/bike_rentals.parquet")
    input_dir = tmp_path / "inbox"
    initial_mask = (rows["seasons"].to_numpy() == "Winter") & (
        rows["holiday"].to_numpy() == "Workday"
    )
    settings = RunSettings(Linear(), SQUARED_LOSS.name, rounds=20)
    mixture = StreamingRegression(
        spark, str(tmp_path / "output"), datasets.RENTALS, settings
    )

    def refresh():
        run_available_now(
            spark,
            mixture.follow(
                stream_table(
                    spark, str(input_dir), "bike_rentals", max_files_per_batch=1
                )
            ),
        )

    write_input_batch(rows.slice(0, 0), input_dir, "bike_rentals")
    write_input_batch(rows.filter(initial_mask), input_dir, "bike_rentals")
    refresh()
    pq.write_table(
        rows.slice(0, 0), input_dir / "bike_rentals.parquet" / "part-1.parquet"
    )
    write_input_batch(rows.filter(~initial_mask), input_dir, "bike_rentals")
    run_and_crash_after_writing(refresh, monkeypatch)
    refresh()

    rentals_df = read_table(spark, folder, "bike_rentals")
    expected = train(prepare(rentals_df, datasets.RENTALS), settings)
    assert_same_rows(mixture.read().history, expected.history)
    assert_same_rows(
        mixture.read().score(rentals_df), expected.score(rentals_df), atol=1e-7
    )


def test_state_settings_do_not_leak_into_session(spark, folder, tmp_path):
    config_key = "spark.sql.shuffle.partitions"
    with setting(spark, config_key, "1"):
        spark.conf.unset(config_key)
        counts = StoredTotals(spark, str(tmp_path), ["sex"], {"count": F.count("*")})
        query = start(
            spark,
            counts.follow(stream_table(spark, folder, "screenings")),
            availableNow=True,
        )
        query.awaitTermination()
        assert spark.conf.get(config_key, None) is None
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )


def test_stream_resumes_from_rocksdb_state_after_restart(
    spark, folder, db, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "is_single_machine", lambda _: False)
    rows = pq.read_table(f"{folder}/predictions.parquet")
    write_input_batch(rows.slice(0, 1000), tmp_path, "predictions")
    streams.stream_group_audit(spark, str(tmp_path))
    pq.write_table(
        rows.slice(0, 0), tmp_path / "predictions.parquet" / "part-0.parquet"
    )
    write_input_batch(rows.slice(900), tmp_path, "predictions")
    result_df = streams.stream_group_audit(spark, str(tmp_path))
    assert_same_rows(result_df, db.sql(streams_sql.STREAM_GROUP_AUDIT).to_arrow_table())
    assert any(
        Path(get_state_folder(spark, "group_audit", str(tmp_path))).rglob("*.changelog")
    )


def test_streaming_regression_rejects_classifier(spark):
    with pytest.raises(ValueError, match="Only a regression"):
        StreamingRegression(
            spark, "unused", datasets.RECIDIVISM, RunSettings(Logistic(), "Log-Loss", 1)
        )


def test_state_table_upserts_by_key_and_hides_uncommitted_batches(
    spark, tmp_path, monkeypatch
):
    aggregates = {
        "count": F.count("*"),
        "known": F.count("value"),
        "total": F.sum("value"),
    }
    table = StoredTotals(spark, str(tmp_path), ["key"], aggregates)
    schema = pa.schema({"key": "str", "value": "int64"})

    def ingest(*rows):
        write_input_batch(
            pa.table(list(map(list, zip(*rows))), schema), tmp_path, "rows"
        )
        stream_df = spark.readStream.schema("key string, value long").parquet(
            str(tmp_path / "rows.parquet")
        )
        run_available_now(spark, table.follow(stream_df))

    ingest(("a", 1), (None, 2), ("b", None))
    run_and_crash_after_writing(lambda: ingest(("a", 4), ("c", 8)), monkeypatch)
    assert set(table.read().collect()) == {
        ("a", 1, 1, 1),
        (None, 1, 1, 2),
        ("b", 1, 0, None),
    }
    ingest((None, 16))
    assert set(table.read().collect()) == {
        ("a", 2, 2, 5),
        (None, 2, 2, 18),
        ("b", 1, 0, None),
        ("c", 1, 1, 8),
    }
    changes_df = (
        table.changes().filter("batch_id > 0").select("batch_id", "key", "total")
    )
    assert set(changes_df.collect()) == {(1, "a", 5), (1, "c", 8), (2, None, 18)}
