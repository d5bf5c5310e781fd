"""Jobs that parse raw text into cleaned files with headers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import text
from evenhand.operators.cleaning import assign_plurality_group, recode
from evenhand.operators.prepare import DatasetSpec
from evenhand.plans.workspace import new_folder
from evenhand.queries import datasets
from evenhand.queries.outputs import get_output_folder
from evenhand.sources.csv_records import read_csv, write_csv
from evenhand.sources.fixed_layout import Field, Layout
from evenhand.sources.headed_lines import (
    infer_file_layouts,
    read_columns,
    select_by_header,
    typed_cells,
)
from evenhand.sources.tables import read_table
from evenhand.sources.text_files import write_cleaned

# Limit to nine digits so the value always fits in a 32-bit int.
_INTEGER_PATTERN = r"-?[0-9]{1,9}"

# Census income labels. The leading space is there because the files have a space after every comma.
INCOME_CLASSES = {" <=50K": 0, " >50K": 1}

# Maps population share columns to group names, in tie-breaking order.
RACE_SHARES = {
    "racepctblack": "black",
    "racepctwhite": "white",
    "racepctasian": "asian",
    "racepcthisp": "hispanic",
}

WINE_COLORS = {"wine_white": "white", "wine_red": "red"}
WINE_COLUMNS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur",
    "total_sulfur",
    "density",
    "ph",
    "sulphates",
    "alcohol",
    "quality",
)


def _census_int_field(name: str) -> Field:
    return Field(
        name, f"(?: *+{_INTEGER_PATTERN} *+)?", lambda field: field.try_cast("int")
    )


def _census_text_field(name: str) -> Field:
    return Field(name, "[^,]*+", text.empty_as_null)


# The 15 comma-separated fields of a census record.
CENSUS_LAYOUT = Layout(
    (
        _census_int_field("age"),
        _census_text_field("workclass"),
        _census_int_field("fnlwgt"),
        _census_text_field("education"),
        _census_int_field("education_num"),
        *map(
            _census_text_field,
            ("marital_status", "occupation", "relationship", "race", "sex"),
        ),
        *map(_census_int_field, ("capital_gain", "capital_loss", "hours_per_week")),
        _census_text_field("native_country"),
        Field(
            "income",
            "|".join(INCOME_CLASSES),
            lambda field: recode(field, INCOME_CLASSES),
        ),
    ),
    separator=",",
)


def _credit_int_field(name: str) -> Field:
    return Field(name, _INTEGER_PATTERN, lambda field: field.try_cast("int"))


def _credit_code_field(name: str) -> Field:
    return Field(name, r"\S++(?<=[0-9])", text.code_suffix)


# The 21 fields of a credit record. The last is the raw label: 1 for a good loan, 2 for a bad one.
CREDIT_LAYOUT = Layout(
    (
        _credit_code_field("account_balance"),
        _credit_int_field("duration_months"),
        _credit_code_field("payment_status"),
        _credit_code_field("purpose"),
        _credit_int_field("credit_amount"),
        _credit_code_field("savings"),
        _credit_code_field("employment_length"),
        _credit_int_field("instalment_percent"),
        _credit_code_field("sex_marital_status"),
        _credit_code_field("guarantors"),
        _credit_int_field("address_duration"),
        _credit_code_field("most_valuable_asset"),
        _credit_int_field("age"),
        _credit_code_field("concurrent_credits"),
        _credit_code_field("apartment_type"),
        _credit_int_field("credits_at_bank"),
        _credit_code_field("occupation"),
        _credit_int_field("dependents"),
        _credit_code_field("telephone"),
        _credit_code_field("foreign_worker"),
        Field("creditability", "0{0,8}[12]", lambda field: field.try_cast("int") - 1),
    ),
    separator=r"\s++",
    padding=r"\s*+",
)


def _clean_lines(lines_df: DataFrame, layout: Layout, name: str) -> DataFrame:
    output_folder = get_output_folder(lines_df.sparkSession, name)
    return write_cleaned(
        layout.parse(lines_df, "line_id"),
        output_folder,
        rejected=layout.rejected(lines_df),
    )


def clean_census_file(spark: SparkSession, folder: str) -> DataFrame:
    """Parse headerless census lines into a file with a header, typed columns and a 0/1 income label.

    Malformed lines are quarantined alongside the output. String values keep their leading space.
    """
    return _clean_lines(
        read_table(spark, folder, "census_lines"), CENSUS_LAYOUT, "census"
    )


def clean_credit_file(spark: SparkSession, folder: str) -> DataFrame:
    """Parse whitespace-delimited credit lines into an all-integer file with a header, labelling bad loans as 1.

    Category codes are reduced to their last digit. Malformed lines are quarantined alongside the output.
    """
    return _clean_lines(
        read_table(spark, folder, "credit_lines"), CREDIT_LAYOUT, "credit"
    )


def clean_communities_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write all communities to a file with a header, assigning each to the group with its largest population share."""
    communities_df = read_table(spark, folder, "communities")
    measure_columns = [
        name for name in communities_df.columns[1:] if name not in RACE_SHARES
    ]
    cleaned_df = assign_plurality_group(
        communities_df, RACE_SHARES, "plurality_race"
    ).select("row_no", "plurality_race", *measure_columns)
    return write_cleaned(
        cleaned_df,
        get_output_folder(spark, "communities"),
        expected_rows=communities_df.count(),
    )


def combine_wine_files(spark: SparkSession, folder: str) -> DataFrame:
    """Union the white and red wine files by column name into one file, with ``color`` as the group column."""

    def parse_header(header: Column, separator: str) -> Column:
        return text.split_plain(F.replace(header, F.lit('"')), separator)

    lines_df = read_table(spark, folder, "csv_lines").filter(
        F.col("dataset").isin(*WINE_COLORS)
    )
    layouts = infer_file_layouts(lines_df, parse_header, separator=";")
    wines_df = select_by_header(
        lines_df, layouts, dict.fromkeys(WINE_COLUMNS, text.plain_decimal)
    )
    combined_df = wines_df.withColumn(
        "color", recode(F.col("dataset"), WINE_COLORS)
    ).drop("dataset")
    return write_cleaned(combined_df, get_output_folder(spark, "wine"))


def read_csv_sniffed(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per cell of each CSV file with a header, inferring the delimiter and column types per file."""
    return typed_cells(read_table(spark, folder, "csv_lines"))


def _read_with_spec(
    spark: SparkSession,
    folder: str,
    dataset: str,
    spec: DatasetSpec,
    text_columns: Collection[str],
    quoted: bool,
) -> DataFrame:
    lines_df = read_table(spark, folder, "csv_lines").filter(
        F.col("dataset") == dataset
    )
    return read_columns(
        lines_df, [*spec.groups, *spec.features, spec.label], text_columns, quoted
    )


def read_fires(spark: SparkSession, folder: str) -> DataFrame:
    """Read the forest fire files into a single DataFrame."""
    return _read_with_spec(
        spark, folder, "fires", datasets.FIRES, ("month", "day"), quoted=False
    )


def read_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Read the heart failure files into a single DataFrame."""
    return _read_with_spec(
        spark, folder, "heart", datasets.HEART, ("sex",), quoted=False
    )


def read_students(spark: SparkSession, folder: str) -> DataFrame:
    """Read the student files, which have quoted string fields, into a single DataFrame."""
    return _read_with_spec(
        spark, folder, "student", datasets.GRADES, ("sex",), quoted=True
    )


def read_csv_multiline_records(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the screenings through CSV, inferring the format on read. Charges contain quotes and newlines."""
    screenings_df = read_table(spark, folder, "screenings").drop("screened_at")
    export_folder = new_folder(spark, "screenings")
    write_csv(
        screenings_df,
        export_folder,
        ";",
        records_per_file=min(screenings_df.count() // 4 + 1, 500_000),
    )
    return read_csv(spark, export_folder).select(
        *[F.col(name).cast(dtype) for name, dtype in screenings_df.dtypes]
    )
