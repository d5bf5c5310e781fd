"""Jobs that encode, split and save training data, and compute group statistics."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.operators import encoding, groups, labels
from evenhand.operators.cleaning import recode, union_tagged
from evenhand.operators.encoding import Encoding
from evenhand.operators.prepare import filter_complete_rows, prepare
from evenhand.operators.sparse_encoding import POSITIONS, VALUES
from evenhand.operators.splits import hold_out
from evenhand.queries import datasets
from evenhand.queries.files import read_fires
from evenhand.queries.outputs import (
    get_dataset_store,
    get_output_folder,
    get_state_folder,
)
from evenhand.sources.synthetic import SyntheticSpec, generate_table
from evenhand.sources.tables import read_table
from evenhand.sources.versions import VersionedOutput

# Random seed for the synthetic table.
GENERATOR_SEED = 8890956
LAST_QUARTER = ("oct", "nov", "dec")
LABEL_COLUMNS = {
    "screenings": "two_year_recid",
    "bike_rentals": "rented_bike_count",
    "card_accounts": "default_next_month",
    "communities": "violentcrimesperpop",
}


def _columns_between(df: DataFrame, first: str, last: str) -> list[str]:
    """Return the column names from ``first`` to ``last``, inclusive."""
    return df.columns[df.columns.index(first) : df.columns.index(last) + 1]


def prepare_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Save the screenings as training data grouped by race and sex, and return the rows with their group IDs."""
    spec = replace(
        datasets.RECIDIVISM_BY_RACE_AND_SEX,
        name="screenings",
        features=("age", "priors_count", "c_charge_degree", "juv_fel_count"),
        indicators={},
        classes=None,
    )
    store = get_dataset_store(spark, folder)
    dataset = store.save(prepare(read_table(spark, folder, "screenings"), spec))
    return groups.with_group_ids(
        dataset.rows, spec.groups, store.groups(spec.name)
    ).select(
        "case_id",
        "race",
        "sex",
        "race_id",
        "sex_id",
        "features",
        "label",
        F.lit(dataset.is_binary).alias("is_binary"),
    )


def prepare_csv_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Save the forest fire files as training data for predicting burned area, grouped by month."""
    dataset = get_dataset_store(spark, folder).save(
        prepare(read_fires(spark, folder), datasets.FIRES)
    )
    return dataset.rows.withColumnRenamed("month", "group_value")


def prepare_sparse_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Save the line items as training data for predicting price, with parts and suppliers one-hot encoded.

    Each row holds a sparse vector of size ``feature_count``, storing only its non-zero features.
    """
    read_source = partial(read_table, spark, folder, "lineitem")
    dataset = get_dataset_store(spark, folder).load_or_prepare(
        datasets.LINE_PRICES, read_source
    )
    return dataset.rows.select(
        *dataset.spec.keys,
        F.col("l_returnflag").alias("group_value"),
        "label",
        F.lit(dataset.encoding.width).cast("long").alias("feature_count"),
        POSITIONS,
        VALUES,
    )


def reuse_prepared_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Request the encoded card accounts twice. The second request is served from the dataset store."""
    spec = replace(
        datasets.DEFAULTS,
        name="card_accounts",
        groups_as_features=True,
        categorical=("sex", "education", "marriage"),
        classes=None,
        detect_classes=False,
    )
    store = get_dataset_store(spark, folder)
    read_source = partial(read_table, spark, folder, "card_accounts")
    store.load_or_prepare(spec, read_source)
    return store.load_or_prepare(spec, read_source).rows


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each bank call with no missing features as a feature vector that includes its group."""
    calls_df = read_table(spark, folder, "bank_calls")
    feature_columns = _columns_between(calls_df, "job", "poutcome")
    calls_df = filter_complete_rows(calls_df, feature_columns)
    return calls_df.select(
        "call_id",
        encoding.fit_encoding(calls_df, feature_columns).features().alias("features"),
    )


def encode_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save an encoding on the calls through September, then apply it to the fourth-quarter calls."""
    calls_df = read_table(spark, folder, "bank_calls")
    required_columns = _columns_between(calls_df, "age", "poutcome")
    calls_df = filter_complete_rows(calls_df, required_columns)
    is_new = F.col("call_month").isin(*LAST_QUARTER)
    fitted_encoding = encoding.fit_encoding(
        calls_df.filter(~is_new),
        [name for name in required_columns if name != "call_month"],
    )
    with VersionedOutput(
        spark, get_output_folder(spark, "call_encoding")
    ).publish() as staged_version:
        staged_version.notes.update(fitted_encoding.to_notes())

    saved_encoding = Encoding.from_notes(staged_version.reopen().notes)
    return calls_df.filter(is_new).select(
        "call_id",
        saved_encoding.features().alias("features"),
        saved_encoding.unseen_count().alias("unseen_count"),
    )


def binarize_label(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the bank calls' string label as 0/1, inferring the classes from the data."""
    return labels.binarize(
        read_table(spark, folder, "bank_calls").select("call_id", "y"), "y"
    )


def label_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each table's label column: whether it is binary, its range, and the derived step scale."""
    label_dfs = {
        table: read_table(spark, folder, table).select(
            F.col(label_column).cast("double").alias("label")
        )
        for table, label_column in LABEL_COLUMNS.items()
    }
    return union_tagged(
        {table: labels.profile_labels(df, "label") for table, df in label_dfs.items()},
        "dataset",
    )


def rescale_pow10(spark: SparkSession, folder: str) -> DataFrame:
    """Scale each numeric feature of the card accounts and communities by a power of ten to a magnitude below 10."""

    def rescale_table(name: str, first: str, last: str) -> DataFrame:
        df = read_table(spark, folder, name)
        numeric_columns = _columns_between(df, first, last)
        features_df = df.select(
            F.col(df.columns[0]).alias("row_id"),
            encoding.finite_vector(numeric_columns).alias("features"),
        )
        divisors = encoding.power_of_ten_divisors(features_df, len(numeric_columns))
        return features_df.withColumn(
            "features", encoding.divide(F.col("features"), divisors)
        )

    column_ranges = {
        "card_accounts": ("limit_bal", "pay_amt6"),
        "communities": ("population", "indicator_20"),
    }
    return union_tagged(
        {name: rescale_table(name, *bounds) for name, bounds in column_ranges.items()},
        "dataset",
    )


def split_stratified(spark: SparkSession, folder: str) -> DataFrame:
    """Split the screenings stratified by race, holding out exactly 25% of each stratum, rounded up."""
    cases_df = (
        read_table(spark, folder, "screenings").select("case_id", "race").dropna()
    )
    split_df = hold_out(
        cases_df, ["case_id"], 0.25, datasets.SPLIT_SEED, strata=["race"]
    )
    return split_df.select(
        "case_id",
        "race",
        "split_name",
        F.col("stratum_rows").alias("group_rows"),
        "validation_rows",
    )


def split_random(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out exactly 25% of all screenings, rounded up. This unstratified split is used when group types overlap."""
    cases_df = (
        read_table(spark, folder, "screenings")
        .select("case_id", "race", "sex")
        .dropna()
    )
    split_df = hold_out(cases_df, ["case_id"], 0.25, datasets.SPLIT_SEED)
    return split_df.select(*cases_df.columns, "split_name", "validation_rows")


def generate_grouped_table(spark: SparkSession, folder: str) -> DataFrame:
    """Generate and save a synthetic table with the screenings' row count and a separate linear model per group.

    If the table already exists, it is reused.
    """
    spec = SyntheticSpec(
        rows=read_table(spark, folder, "screenings").count(), seed=GENERATOR_SEED
    )
    output = VersionedOutput(
        spark, get_state_folder(spark, f"generated_{spec.rows}_{spec.seed}", folder)
    )
    if not output.exists():
        with output.publish() as staged_version:
            staged_version.write({"rows": generate_table(spark, spec)})
    return (
        output.current()
        .table("rows")
        .withColumnRenamed(spec.group_columns[0], "group_value")
    )


def group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID, row count and row share of each race and sex group in the screenings."""
    group_columns = ["race", "sex"]
    return groups.list_groups(
        read_table(spark, folder, "screenings").dropna(subset=group_columns),
        group_columns,
        ["case_id"],
    )


def group_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bank calls with positive and negative labels in each job, marital and education group."""
    subscribed = recode(F.col("y"), {"no": 0, "yes": 1})
    return groups.count_classes(
        read_table(spark, folder, "bank_calls"),
        ["job", "marital", "education"],
        subscribed,
    )


def approx_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each string column, which indicates its one-hot encoded width."""
    tables = {
        name: read_table(spark, folder, name) for name in ("screenings", "bank_calls")
    }
    return union_tagged(
        {name: encoding.estimate_levels(df) for name, df in tables.items()}, "dataset"
    )
