import csv
import io
import random

import pytest

from riskloom.session import session_settings
from riskloom.sources.csv_files import read_column_descriptions, read_csv


def write_csv_file(tmp_path, text, encoding="utf-8"):
    path = tmp_path / "delivery.csv"
    path.write_bytes(text.encode(encoding))
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_na_tokens_as_null_and_preserves_other_text(spark, tmp_path, line_end):
    lines = [
        "NOTE,ID,Amount",
        '" a, ""b""\nc ",9007199254740993,1e-3',
        "N/A,NA,nan",
        '"",12.0,',
        " NA,1,None",
        "#\\,2,-0.5",
    ]
    df = read_csv(
        spark,
        write_csv_file(tmp_path, line_end.join(lines)),
        {"id": "bigint", "amount": "double", "note": "string"},
    )
    assert df.dtypes == [("note", "string"), ("id", "bigint"), ("amount", "double")]
    assert df.collect() == [
        (' a, "b"\nc ', 9007199254740993, 0.001),
        (None, None, None),
        (None, 12, None),
        (" NA", 1, None),
        ("#\\", 2, -0.5),
    ]


def test_preserves_carriage_returns_in_quoted_fields(spark, tmp_path):
    df = read_csv(
        spark,
        write_csv_file(tmp_path, 'id,note\n1,"a\r\nb\rc"\n'),
        {"id": "int", "note": "string"},
    )
    assert df.collect() == [(1, "a\r\nb\rc")]


def test_schema_inference_ignores_na_tokens(spark, tmp_path):
    df = read_csv(
        spark,
        write_csv_file(tmp_path, "a,b,c,d\n1,1.5,1d,NA\nNA,2,3,\n"),
        multiline=False,
    )
    assert df.dtypes == [
        ("a", "bigint"),
        ("b", "double"),
        ("c", "string"),
        ("d", "double"),
    ]
    assert df.collect() == [(1, 1.5, "1d", None), (None, 2.0, "3", None)]


def test_raises_on_type_mismatch(spark, tmp_path):
    with pytest.raises(
        Exception, match="Column id holds a value that is no bigint: 1.5"
    ):
        read_csv(
            spark, write_csv_file(tmp_path, "id\n1.5\n"), {"id": "bigint"}
        ).collect()


def test_raises_on_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns amount"):
        read_csv(
            spark,
            write_csv_file(tmp_path, "id\n1\n"),
            {"id": "bigint", "amount": "double"},
        )


def test_reads_data_dictionary_as_latin_1_and_matches_table_name_literally(
    spark, tmp_path
):
    text = ',Table,Row,Description\n1,a_{x|y}.csv,ÂGE," dit ""âge"",\nici "\n2,a_x.csv,B,other\n3,a_{x|y}.csv,C,\n'
    descriptions_df = read_column_descriptions(
        spark, write_csv_file(tmp_path, text, "latin-1"), "a_{x|y}.csv"
    )
    assert descriptions_df.collect() == [("ÂGE", ' dit "âge",\nici '), ("C", None)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_file_is_read_correctly_across_partitions(
    spark, many_tasks, tmp_path, line_end
):
    # Synthetic notes that resemble CSV records, plus one that spans several input splits.
    notes = ["plain", 'a\n7,"b"\n', "\n\n", '"', "\ufeffé\r\n😀", ",\r"] * 150 + [
        '"x"\n\n' * 1_500
    ]
    rows = [
        (note, row_id)
        for row_id, note in enumerate(random.Random(1).sample(notes, len(notes)))
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([("NOTE", "ID"), *rows])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        actual = read_csv(
            spark,
            write_csv_file(tmp_path, buffer.getvalue(), "utf-8-sig"),
            {"id": "int", "note": "string"},
        )
        actual = (
            actual.selectExpr("*", "spark_partition_id() AS task")
            .orderBy("id")
            .collect()
        )
    assert [row[:2] for row in actual] == rows and len({row.task for row in actual}) > 5


def test_raises_on_unpaired_quote_or_header_mismatch(spark, tmp_path):
    with pytest.raises(ValueError, match="unpaired quote"):
        read_csv(spark, write_csv_file(tmp_path, 'a,b\n1,"open\n'))
    write_csv_file(tmp_path, "a,b\n1,2\n")
    (tmp_path / "second.csv").write_text("b,a\n3,4\n")
    with pytest.raises(Exception, match="A file has the header"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()
