"""Parse multiple delimited files, each with its own separator and header.

Spark's CSV reader applies one separator and one column order to all input files. These operators instead
take a DataFrame of lines (``file_id``, 1-based ``line_no``, ``raw_line``) and join each line to its
file's layout, so a large file is partitioned across tasks like any other data.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions import text
from evenhand.plans.bounded import materialize
from evenhand.plans.joins import lookup_join
from evenhand.plans.workspace import checkpoint_table

Splitter = Callable[[Column, str], Column]

SEPARATORS = (";", ",")
# Ordered narrowest to widest. A column takes the widest type of its values.
COLUMN_TYPES = ("integer", "decimal", "text")


def _split_by_file_separator(line: Column, splitter: Splitter) -> Column:
    preferred_sep, fallback_sep = SEPARATORS
    return F.when(
        F.col("separator") == preferred_sep, splitter(line, preferred_sep)
    ).otherwise(splitter(line, fallback_sep))


def infer_file_layouts(
    lines: DataFrame,
    header_splitter: Splitter = text.split_plain,
    separator: str | None = None,
) -> DataFrame:
    """Infer the ``separator`` and column ``names`` of each file that has a header line.

    By default, the separator is a semicolon if either of the first two lines contains one, otherwise a comma.
    """
    if separator not in (None, *SEPARATORS):
        raise ValueError(f"The separator must be one of {SEPARATORS}.")
    preferred_sep, fallback_sep = SEPARATORS
    detected_sep = F.when(
        F.bool_or(F.col("raw_line").contains(preferred_sep)), preferred_sep
    ).otherwise(fallback_sep)
    return (
        lines.filter(F.col("line_no").between(1, 2))
        .groupBy("file_id")
        .agg(
            (detected_sep if separator is None else F.lit(separator)).alias(
                "separator"
            ),
            F.max(F.when(F.col("line_no") == 1, F.col("raw_line"))).alias("header"),
        )
        .filter(F.col("header").isNotNull())
        .select(
            "file_id",
            "separator",
            _split_by_file_separator(F.col("header"), header_splitter).alias("names"),
        )
    )


def _parse_records(
    lines: DataFrame, layouts: DataFrame, splitter: Splitter
) -> DataFrame:
    """Split data lines into ``fields``, dropping lines that do not match the header's ``field_count``."""
    data_lines = lookup_join(lines.filter(F.col("line_no") > 1), layouts, ["file_id"])
    # The generator blocks predicate pushdown, so each line is split only once regardless of downstream filters.
    fields = F.explode(F.array(_split_by_file_separator(F.col("raw_line"), splitter)))
    return data_lines.withColumn("fields", fields).filter(
        F.size("fields") == F.col("field_count")
    )


def select_by_header(
    lines: DataFrame,
    layouts: DataFrame,
    converters: Mapping[str, Callable[[Column], Column]],
    splitter: Splitter = text.split_plain,
) -> DataFrame:
    """Return one row per record, replacing ``raw_line`` with a column for each name in ``converters``.

    Each column is read from the first field with that name in the file's header, and is null if the file
    has no such field.
    """
    # Missing columns map to an out-of-bounds index, which reads as null.
    positions = F.transform(
        F.lit(list(converters)),
        lambda name: F.pmod(
            F.array_position("names", name) - 1, F.size("names") + 1
        ).cast("int"),
    )
    indexed_layouts = layouts.select(
        "file_id",
        "separator",
        F.size("names").alias("field_count"),
        positions.alias("positions"),
    )
    converted_cols = [
        convert(F.get("fields", F.get("positions", index))).alias(name)
        for index, (name, convert) in enumerate(converters.items())
    ]
    passthrough_cols = [name for name in lines.columns if name != "raw_line"]
    return _parse_records(lines, indexed_layouts, splitter).select(
        *passthrough_cols, F.inline(F.array(F.struct(*converted_cols)))
    )


def _infer_quoted_layouts(lines: DataFrame) -> DataFrame:
    return infer_file_layouts(lines, text.split_quoted).withColumn(
        "names", F.transform("names", text.unquote)
    )


def read_columns(
    lines: DataFrame,
    names: Sequence[str],
    text_columns: Collection[str] = (),
    quoted: bool = False,
) -> DataFrame:
    """Read the named columns from all files, parsing ``text_columns`` as strings and the rest as plain decimals.

    Empty and unparseable values become null. Double quotes enclose fields only if ``quoted`` is true.
    """

    def make_converter(name: str) -> Callable[[Column], Column]:
        parse = text.empty_as_null if name in text_columns else text.plain_decimal
        return (lambda field: parse(text.unquote(field))) if quoted else parse

    converters = {name: make_converter(name) for name in names}
    if quoted:
        return select_by_header(
            lines, _infer_quoted_layouts(lines), converters, text.split_quoted
        )
    return select_by_header(lines, infer_file_layouts(lines), converters)


def _cells(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Explode records into one row per field, with its ``position``, ``text_value`` and file layout."""
    layouts_with_counts = layouts.withColumn("field_count", F.size("names"))
    return (
        _parse_records(
            lines.filter(F.col("raw_line") != ""),
            layouts_with_counts,
            text.split_quoted,
        )
        .select("*", F.posexplode("fields").alias("position", "field"))
        .withColumn("text_value", text.unquote(F.col("field")))
        .withColumn("text_value", text.empty_as_null(F.col("text_value")))
    )


def _infer_column_types(cells: DataFrame) -> DataFrame:
    """Infer each file's column ``types``, ordered by position."""
    value = F.col("text_value")
    type_rank = (
        F.when(text.matches(value, text.INTEGER), COLUMN_TYPES.index("integer"))
        .when(text.matches(value, text.DECIMAL), COLUMN_TYPES.index("decimal"))
        .when(value.isNotNull(), COLUMN_TYPES.index("text"))
    )
    widest_type = F.coalesce(
        F.get(F.lit(list(COLUMN_TYPES)), F.max(type_rank)), F.lit("decimal")
    )
    return (
        cells.groupBy("file_id", "position")
        .agg(widest_type.alias("type"))
        .groupBy("file_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "type")))["type"].alias(
                "types"
            )
        )
    )


def typed_cells(lines: DataFrame) -> DataFrame:
    """Return one row per field of each record, with its column name and inferred column type.

    Fields may be quoted. A column is ``integer`` or ``decimal`` if all its values in that file parse as such,
    and ``decimal`` if all are null. ``number_value`` is null in ``text`` columns. As with Spark's own schema
    inference, the lines are parsed twice; individual fields are never shuffled.
    """
    layouts = materialize(_infer_quoted_layouts(lines))
    typed_layouts = checkpoint_table(
        layouts.join(_infer_column_types(_cells(lines, layouts)), "file_id")
    )
    position = F.col("position")
    return _cells(lines, typed_layouts).select(
        "file_id",
        "line_no",
        (position + 1).alias("column_no"),
        "separator",
        F.get("names", position).alias("column_name"),
        F.get("types", position).alias("column_type"),
        "text_value",
        F.when(
            F.get("types", position) != "text", F.col("text_value").cast("double")
        ).alias("number_value"),
    )
