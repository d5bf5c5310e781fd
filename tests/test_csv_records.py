import csv
import random

import pytest

from evenhand.sources.csv_records import read_csv, detect_file_layouts, write_csv
from tests.helpers import setting

TEXT_FRAGMENTS = [*'""\n\n\r;;,\\ \t#\x00é😀 ', "\r\n", "word", "null", "'"]


def make_edge_case_strings(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 6))) for _ in range(count)
    ]


def write_with_python(path, rows, **dialect):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, **dialect).writerows(rows)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [*make_edge_case_strings(1, 3000), 'long "x"\n' * 50_000, "", None]
    rows = [(text, i, texts[i - 1]) for i, text in enumerate(texts)]
    write_csv(
        spark.createDataFrame(rows, "a string, n int, `b.c` string"),
        str(tmp_path / "out"),
        ";",
        400,
    )
    csv.field_size_limit(1 << 20)
    records = [
        record
        for path in (tmp_path / "out").glob("*.csv")
        for record in list(
            csv.reader(path.open(newline="", encoding="utf-8"), delimiter=";")
        )[1:]
    ]
    assert sorted(records, key=lambda record: int(record[1])) == [
        [a or "", str(n), b or ""] for a, n, b in rows
    ]
    loaded_df = read_csv(spark, str(tmp_path / "out"))
    assert loaded_df.dtypes == [("a", "string"), ("n", "int"), ("b.c", "string")]
    assert list(map(tuple, loaded_df.orderBy("n").collect())) == [
        (a or None, n, b or None) for a, n, b in rows
    ]


def test_detects_separator_header_and_line_ending_per_file(spark, tmp_path):
    texts = [f"x{text}x" for text in make_edge_case_strings(2, 300)]
    write_with_python(
        tmp_path / "a [1] 100%.csv",
        [("id", "note"), (0, "plain"), *enumerate(texts, start=1)],
    )
    write_with_python(
        tmp_path / "b.csv",
        [("note", "extra", "id"), ("two\nlines", 1.5, 2**40)],
        delimiter=";",
    )
    (tmp_path / "c.csv").write_text('id,note\n-1,a 5" disk\n-2,plain\n')
    (tmp_path / "d.csv").write_text('id,note\r-3,"old"\r')
    (tmp_path / "e.csv").write_text("id,note\n")
    (tmp_path / "f.csv").touch()
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("id", "bigint"), ("note", "string"), ("extra", "double")]
    expected_notes = ["old", "plain", 'a 5" disk', "plain", *texts, "two\nlines"]
    assert [row.note for row in df.orderBy("id").collect()] == expected_notes


def test_only_files_with_quoted_line_breaks_use_multiline_mode(spark, tmp_path):
    rows = [("id", "note"), *((i, 'say "hi", twice') for i in range(2000))]
    write_with_python(tmp_path / "plain.csv", rows)
    write_with_python(tmp_path / "broken.csv", [*rows, (2000, "late; and\nbroken")])
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        layouts = (
            detect_file_layouts(spark, str(tmp_path))
            .orderBy("file")
            .select("separator", "multiline")
            .collect()
        )
        counts_df = (
            read_csv(spark, str(tmp_path))
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        partition_sizes = sorted(size for _, size in counts_df.collect())
    assert layouts == [(",", True), (",", False)]
    assert (
        partition_sizes[-1] == 2001
        and sum(partition_sizes) == 4001
        and len(partition_sizes) > 10
    )


def test_infers_column_types_from_all_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        f"flag,mixed,real,code,nothing,huge\nTRUE,true,1,1f,,{10**20}\nfalse,1,-2e3,2,,1\n"
    )
    assert read_csv(spark, str(tmp_path)).first() == (
        True,
        "true",
        1.0,
        "1f",
        None,
        str(10**20),
    )


def test_raises_when_no_file_has_a_header(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(tmp_path))
