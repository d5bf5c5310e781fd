"""Schemas and readers for the warehouse tables used by the bundled jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _format_numbered_columns(template: str, count: int) -> str:
    return ", ".join(template.format(number) for number in range(1, count + 1))


SCHEMAS = {
    "predictions": """
        prediction_id bigint, model_id bigint, scored_at timestamp_ntz, race string, sex string,
        age_band string, outcome int, probability double""",
    "screenings": """
        case_id bigint, screened_at timestamp_ntz, race string, sex string, age int, priors_count int,
        c_charge_degree string, juv_fel_count int, two_year_recid int, c_charge_desc string""",
    "bike_rentals": """
        rental_id bigint, station_id bigint, rental_date date, seasons string, hour_of_day int,
        temperature double, humidity double, wind_speed double, visibility double, dew_point double,
        solar_radiation double, rainfall double, snowfall double, holiday string, functioning_day string,
        rented_bike_count int""",
    "bank_calls": """
        call_id bigint, job string, age int, marital string, education string, in_default string,
        balance int, housing string, loan string, contact string, call_day int, call_month string,
        duration int, campaign int, pdays int, previous int, poutcome string, y string""",
    "card_accounts": f"""
        account_id bigint, sex int, education int, marriage int, limit_bal double, age int,
        {_format_numbered_columns("pay_{} int", 6)}, {_format_numbered_columns("bill_amt{} double", 6)}, {_format_numbered_columns("pay_amt{} double", 6)},
        default_next_month int""",
    "communities": f"""
        row_no bigint, population double, householdsize double, racepctblack double, racepctwhite double,
        racepctasian double, racepcthisp double, {_format_numbered_columns("indicator_{:02d} double", 20)},
        violentcrimesperpop double""",
    "court_cases": """
        docket_id bigint, court_id bigint, age int, priors_count int, missed_hearings int, days_to_hearing int,
        charge_degree string, release_type string, failed_to_appear int""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string""",
    "census_lines": "line_id bigint, file_name string, raw_line string",
    "credit_lines": "line_id bigint, file_name string, raw_line string",
    "csv_lines": "file_id bigint, line_no bigint, dataset string, raw_line string",
    "run_settings": """
        run_id bigint, sweep_id bigint, dataset string, learner string, loss string, relaxed boolean,
        equal_error boolean, gamma double, num_rounds int, step_a double, test_size double,
        started_at timestamp_ntz""",
    "round_errors": """
        run_id bigint, round_no int, split_name string, metric string, group_type string, group_value string,
        round_error double, logged_at timestamp_ntz""",
    "saved_models": """
        mixture_id bigint, round_no int, dataset string, learner string, intercept double,
        coefficients array<double>, hidden_units array<struct<bias double, weights array<double>>>""",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream of existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The streaming file source rejects a single file path, but accepts a glob matching a file or a directory.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
