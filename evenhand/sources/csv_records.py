"""Read and write CSV files with headers, inferring the separator and schema on read.

Spark can split a file across tasks only if every record is on a single line. One distributed scan uses quote parity to
detect files that may contain multiline records, and only those use the non-splittable ``multiLine`` reader. The same
scan detects each file's separator and which files share a header.
"""

from __future__ import annotations

import re
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from evenhand.functions.columns import column
from evenhand.functions.text import matches
from evenhand.plans.concurrent import run_concurrently
from evenhand.sources.headed_lines import SEPARATORS
from evenhand.sources.versions import LOSSLESS_CSV_OPTIONS

# Ordered narrowest to widest. A column takes the widest type of its values; booleans mixed with others become strings.
_TYPES = ("boolean", "int", "bigint", "double", "string")
_INTEGER_PATTERN = r" *+[-+]?[0-9]++ *+"
_DOUBLE_PATTERN = r"(?i) *+[-+]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[-+]?[0-9]++)?|inf|infinity) *+|nan"


def detect_file_layouts(spark: SparkSession, path: str) -> DataFrame:
    """Return one row of layout metadata per non-empty ``file``.

    ``separator`` is a semicolon if either of the first two lines contains one, otherwise a comma. ``header`` is a hash
    of the first line; ``crlf`` and ``open_header`` flag a trailing carriage return and an unclosed quote on that line.
    A file is ``multiline`` if any line has an unclosed quote, or both a quote and an embedded carriage return.
    """
    line, position, (preferred_sep, fallback_sep) = (
        F.col("value"),
        F.col("position"),
        SEPARATORS,
    )
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    is_multiline = (quote_count % 2 == 1) | (
        (quote_count > 0) & F.instr(line, "\r").between(1, F.length(line) - 1)
    )
    block_stats = (
        spark.read.text(path, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            line,
        )
        .groupBy("file", "block")
        .agg(
            F.count("*").alias("lines"),
            F.min_by(F.xxhash64(line), position).alias("header"),
            F.min_by(line.endswith("\r"), position).alias("crlf"),
            F.min_by(quote_count % 2 == 1, position).alias("open_header"),
            (
                F.min(F.when(line.contains(preferred_sep), position)) - F.min(position)
            ).alias("first_preferred"),
            F.bool_or(is_multiline).alias("multiline"),
        )
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("lines")
    return (
        block_stats.withColumn(
            "first_preferred", line_offset + F.col("first_preferred")
        )
        .groupBy("file")
        .agg(
            F.when(F.min("first_preferred") < 2, preferred_sep)
            .otherwise(fallback_sep)
            .alias("separator"),
            *[
                F.min_by(name, "block").alias(name)
                for name in ("header", "crlf", "open_header")
            ],
            (F.bool_or("multiline") & (F.sum("lines") > 1)).alias("multiline"),
        )
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files using each file's own separator and header, and infer the column types.

    Double-quoted fields may contain separators, doubled quotes and line breaks, and their values are preserved. Empty
    strings and columns missing from a file become null. As in any Spark read, a single process lists the files.
    """
    layouts = (
        detect_file_layouts(spark, path)
        .groupBy("separator", "header", "crlf", "open_header", "multiline")
        .agg(F.sort_array(F.collect_list("file")).alias("files"))
        .collect()
    )
    if not layouts:
        raise ValueError(f"No file at {path} has a header.")
    layouts.sort(key=lambda layout: layout.files)
    raw_dfs = run_concurrently(
        spark, [partial(_read_as_text, spark, layout) for layout in layouts]
    )
    return with_inferred_types(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), raw_dfs)
    )


def write_csv(
    df: DataFrame, path: str, separator: str = ",", records_per_file: int = 1_000_000
) -> None:
    """Write CSV files with headers and minimal quoting to a new folder. Nulls and empty strings become empty fields.

    Records per file are capped because a file with multiline fields must later be read by a single task.
    """
    df.write.save(
        path,
        sep=separator,
        emptyValue="",
        maxRecordsPerFile=records_per_file,
        **LOSSLESS_CSV_OPTIONS,
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns to boolean, integer or double if all their values parse. All-null columns remain strings."""
    ranks = df.select(
        *[
            _type_rank(column(name)).alias(f"rank{index}")
            for index, name in enumerate(df.columns)
        ]
    )
    rank_ranges = ranks.agg(
        *[F.array(F.min(rank), F.max(rank)) for rank in ranks.columns]
    ).first()
    data_types = [
        "string" if max_rank is None or min_rank == 0 < max_rank else _TYPES[max_rank]
        for min_rank, max_rank in rank_ranges
    ]
    return df.select(
        *[
            column(name).cast(data_type).alias(name)
            for name, data_type in zip(df.columns, data_types)
        ]
    )


def _type_rank(value: Column) -> Column:
    number = value.try_cast("bigint")
    integer_type = (
        F.when(number.between(-(2**31), 2**31 - 1), "int")
        .when(number.isNotNull(), "bigint")
        .otherwise("string")
    )
    data_type = (
        F.when(matches(value, _INTEGER_PATTERN), integer_type)
        .when(matches(value, _DOUBLE_PATTERN), "double")
        .when(matches(value, "(?i)true|false"), "boolean")
        .when(value.isNotNull(), "string")
    )
    return F.array_position(F.lit(list(_TYPES)), data_type) - 1


def _read_as_text(spark: SparkSession, layout: Row) -> DataFrame:
    paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in layout.files]
    multiline_options = {
        **LOSSLESS_CSV_OPTIONS,
        "sep": layout.separator,
        "multiLine": True,
    }
    single_line_options = {
        name: value
        for name, value in multiline_options.items()
        if name not in ("multiLine", "lineSep")
    }
    schema = spark.read.load(
        paths[0], **multiline_options if layout.open_header else single_line_options
    ).schema
    raw_df = spark.read.load(
        paths,
        schema=schema,
        **multiline_options if layout.multiline else single_line_options,
    )
    if not (layout.multiline and layout.crlf):
        return raw_df
    # Setting lineSep to CRLF would also make the reader rewrite line endings inside quoted fields, so strip the
    # trailing carriage return from the last column instead.
    *leading_cols, last_col = raw_df.columns
    trimmed = F.nullif(F.regexp_replace(column(last_col), r"\r\z", ""), F.lit(""))
    return raw_df.withColumn(last_col, trimmed).toDF(
        *leading_cols, last_col.removesuffix("\r")
    )
