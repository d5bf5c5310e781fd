"""Remove duplicate runs of lines across a corpus by winnowing over line hashes.

The minimum hash in each window of ``min_lines`` lines is a fingerprint, so two copies of a run of that length always
select the same line. Occurrences that share a fingerprint are extended over the surrounding lines. Each extension
is matched only against its first occurrence, which avoids all-pairs comparison, and overlapping matches chain into
runs of any length.

A line is often a whole paragraph, so a run shorter than the window can still be a long passage or an entire
document. These short runs are matched directly, without winnowing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.llm.frames import (
    left_join_as_struct,
    digest,
    let,
    salted_join,
    unused_column_name,
)
from evenhand.llm.scratch import ScratchDirectory, store

_WHITESPACE = " \t\r\x0b\x0c"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove every substantial run of lines that also occurs earlier, ordered by ``doc_id`` and then start line.

    A run is substantial if it has at least ``min_lines`` lines, has at least ``min_words`` whitespace-separated words,
    or covers its entire text. The earlier occurrence can be anywhere in a text.

    Returns every row with the remaining ``text`` and ``removed_lines``, the zero-based numbers of the removed lines.
    Lines are trimmed and compared by 64-bit hash. Blank lines are preserved, and neither count towards a run nor
    break it. Runs are detected on the original input and never span documents.

    Null text stays null. Duplicate rows get the same result and are not matched against each other. Different texts
    with the same id are ordered by digest. Rows with a null id are excluded from matching and keep their full text.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive.")
    with ScratchDirectory(docs.sparkSession, "lines") as scratch:
        lines = _hashed_lines(F.col("text"), min_words)
        hashed_docs = scratch.store(
            docs.filter(F.col("doc_id").isNotNull()).select(
                "doc_id", digest(F.col("text")).alias("digest"), lines.alias("lines")
            )
        )
        occurrences = _filter_repeated_fingerprints(
            _winnow(hashed_docs, min_lines), scratch
        )
        runs = scratch.store(_extend_to_runs(occurrences, min_lines)).withColumn(
            "substantial", F.lit(True)
        )
        for length in range(1, min_lines):
            runs = runs.unionByName(_short_runs(hashed_docs, length, min_words))
        removals = store(
            _find_duplicate_runs(runs, scratch)
            .select(
                "place.doc_id", "place.digest", F.explode("numbers").alias("number")
            )
            .groupBy("doc_id", "digest")
            .agg(F.sort_array(F.collect_set("number")).alias("numbers")),
            "repeated-lines",
        )

    match_col = unused_column_name(docs, "found")
    removed_lines = F.col(match_col)["numbers"]
    cleaned_text = F.when(removed_lines.isNull(), F.col("text")).otherwise(
        _drop_lines(F.col("text"), removed_lines)
    )
    return (
        left_join_as_struct(
            docs,
            removals.hint("shuffle_hash"),
            {"doc_id": F.col("doc_id"), "digest": digest(F.col("text"))},
            match_col,
        )
        .withColumns(
            {
                "text": cleaned_text,
                "removed_lines": F.coalesce(removed_lines, F.array()),
            }
        )
        .drop(match_col)
    )


def _hashed_lines(text: Column, word_limit: int) -> Column:
    """Return the ``number``, ``hash`` and count of ``words`` (capped at ``word_limit``) of each non-blank line."""

    def to_line_struct(entry: Column) -> Column:
        n_words = F.size(F.split(entry.line, r"\s+", word_limit))
        return F.struct(
            entry.number.alias("number"),
            F.xxhash64(entry.line).alias("hash"),
            n_words.alias("words"),
        )

    lines = F.transform(
        F.split(text, "\n"),
        lambda line, number: F.struct(
            number.alias("number"), F.btrim(line, F.lit(_WHITESPACE)).alias("line")
        ),
    )
    non_blank_lines = F.filter(lines, lambda entry: entry.line != "")
    return F.transform(non_blank_lines, to_line_struct)


def _winnow(hashed_docs: DataFrame, window: int) -> DataFrame:
    """Return each selected ``fingerprint``, its position (``place``) and the lines within a window ``around`` it."""

    def get_lines(first: Column, last: Column) -> Column:
        """Return an inclusive range of lines. Unlike ``slice``, this avoids a full copy and pads with nulls."""
        return F.transform(F.sequence(first, last), lambda index: F.get("lines", index))

    def find_min_index(start: Column) -> Column:
        hashes = get_lines(start, start + window - 1)["hash"]
        return (start + F.array_position(hashes, F.array_min(hashes)) - 1).cast("int")

    def to_fingerprint_struct(index: Column) -> Column:
        context = F.transform(
            get_lines(index - window + 1, index + window - 1),
            lambda line: line.dropFields("words"),
        )
        position = F.struct("doc_id", "digest", index.alias("index"))
        return F.struct(
            F.get("lines", index)["hash"].alias("fingerprint"),
            position.alias("place"),
            context.alias("around"),
        )

    selected = F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.size("lines") - window), find_min_index)
    )
    return hashed_docs.filter(F.size("lines") >= window).select(
        F.inline(F.transform(selected, to_fingerprint_struct))
    )


def _filter_repeated_fingerprints(
    occurrences: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Keep the occurrences of fingerprints that appear more than once."""
    fingerprint_counts = (
        occurrences.groupBy("fingerprint")
        .agg(F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    return salted_join(
        occurrences,
        scratch.store(fingerprint_counts),
        "fingerprint",
        "uses",
        F.col("place"),
    )


def _extend_to_runs(occurrences: DataFrame, window: int) -> DataFrame:
    """Expand each fingerprint occurrence into every run of ``window`` lines that contains it."""
    runs = F.array(
        *[F.slice("around", window - lookback, window) for lookback in range(window)]
    )
    extension = F.struct("backwards", F.col("run.hash").alias("hash"))
    return (
        occurrences.select("place", F.posexplode(runs).alias("backwards", "run"))
        .filter(F.forall("run", lambda line: line.isNotNull()))
        .select(
            "place", extension.alias("extension"), F.col("run.number").alias("numbers")
        )
    )


def _short_runs(hashed_docs: DataFrame, length: int, min_words: int) -> DataFrame:
    """Return every run of ``length`` lines as a forward extension of its first line, with a ``substantial`` flag."""

    def to_run_struct(index: Column) -> Column:
        lines = [F.get("lines", index + offset) for offset in range(length)]
        hashes, line_numbers = (
            F.array(*[line[field] for line in lines]) for field in ("hash", "number")
        )
        return F.struct(
            F.struct("doc_id", "digest", index.alias("index")).alias("place"),
            F.struct(F.lit(0).alias("backwards"), hashes.alias("hash")).alias(
                "extension"
            ),
            line_numbers.alias("numbers"),
            (
                (sum(line["words"] for line in lines) >= min_words)
                | (F.size("lines") == length)
            ).alias("substantial"),
        )

    starts = F.sequence(F.lit(0), F.size("lines") - length)
    return hashed_docs.filter(F.size("lines") >= length).select(
        F.inline(F.transform(starts, to_run_struct))
    )


def _find_duplicate_runs(runs: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return the substantial runs that duplicate an earlier run. The earlier run need not be substantial."""
    run_stats = (
        runs.groupBy("extension")
        .agg(
            F.count("*").alias("copies"),
            F.count_if("substantial").alias("uses"),
            F.min("place").alias("first"),
        )
        .filter("copies > 1 AND uses > 0")
        .drop("copies")
    )
    matches = salted_join(
        runs.filter("substantial"),
        scratch.store(run_stats),
        "extension",
        "uses",
        F.col("place"),
    )
    return matches.filter(F.col("place") > F.col("first"))


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.transform(remaining_numbers, lambda number: lines[number])

    return F.array_join(let(F.split(text, "\n"), get_remaining_lines), "\n")
