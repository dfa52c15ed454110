"""Tests that the CSV scanner matches Python's `csv` module regardless of input splits.

All malformed records are synthetic.
"""

import csv
import io
import itertools
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from paysieve.sources.csv_files import read_delivery_records, write_csv
from paysieve.sources.csv_records import MalformedCsv
from paysieve.sources.csv_scan import scan_csv
from tests.comparison import assert_rows_equal, rows
from tests.made_up import EDGE_CASE_STRINGS, make_df

EDGE_CASE_FILES = [
    'a,b\r\n"x\ny",1\n2,3\n4,5\r\n',
    'a,b\n"x\ny",1\r\n2,3\r\n',
    'a,b\n"x\ny",1\n   \n2,3\n',
    "a,b\n1,2\n \t\n\n3,4",
    "a,b\r1,2\r3,4\r",
    "a,b\r\n1,2\r3,4\n5,6\r\n",
    'a,b\r"x\ry",1\r"x\r\ny\n",2\r',
    '\n\r\na,b\r\n"/a\r\nb",1\r\n"/a\nb",1\r\na,b\r\n',
    'a,b\n5" nail,1\nplain,2\n7" nail,"three\n\nlines"\n"quoted"tail "x,y\n',
]


def parse_with_python_csv(content):
    records = csv.DictReader(io.StringIO(content.lstrip("\r\n"), newline=""))
    return [(record["a"] or None, record["b"] or None) for record in records]


def assert_matches_python_csv(spark, directory, contents):
    for index, content in enumerate(contents):
        (directory / f"{index}.csv").write_bytes(content.encode())
    expected = [
        record for content in contents for record in parse_with_python_csv(content)
    ]
    assert_rows_equal(rows(scan_csv(spark, str(directory), ["a", "b"])), expected)


@pytest.fixture
def split_into(configure):
    def set_split_size(size_bytes):
        settings = {
            "files.maxPartitionBytes": size_bytes,
            "execution.arrow.maxRecordsPerBatch": 7,
        }
        configure({f"spark.sql.{name}": str(value) for name, value in settings.items()})

    return set_split_size


@pytest.mark.parametrize("split_bytes", [9, 2**27])
def test_mixed_line_endings_blank_lines_and_stray_quotes(
    spark, tmp_path, split_into, split_bytes
):
    split_into(split_bytes)
    assert_matches_python_csv(spark, tmp_path, EDGE_CASE_FILES)


@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_random_characters(spark, tmp_path, split_into, line_end):
    split_into(700)
    random_chars = random.Random(1).choices(
        ['"', ",", "\n", "\r", "\r\n", " ", "x", "é"], k=12_000
    )
    assert_matches_python_csv(
        spark, tmp_path, [f"a,b{line_end}" + "".join(random_chars) + 'x"\n']
    )


def test_random_single_line_records(spark, tmp_path):
    rng, content = random.Random(2), io.StringIO()
    fields = (
        "".join(rng.choices('",\\ #x\t', k=rng.randrange(5))) for _ in itertools.count()
    )
    csv.writer(content).writerows(
        [("a", "b"), *itertools.islice(zip(fields, fields), 20_000)]
    )
    assert_matches_python_csv(spark, tmp_path, [content.getvalue()])


def test_edge_case_strings_round_trip(spark, tmp_path):
    records = list(itertools.product(EDGE_CASE_STRINGS, repeat=2))
    write_csv(make_df(spark, "a string, b string", records), str(tmp_path))
    expected = [tuple(field or None for field in record) for record in records]
    assert_rows_equal(rows(scan_csv(spark, str(tmp_path), ["a", "b"])), expected)
    parts = (part.read_bytes().decode() for part in tmp_path.glob("*.csv"))
    assert_rows_equal(
        [record for part in parts for record in parse_with_python_csv(part)], expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [30_000, 2**27])
def test_reads_files_written_by_python_csv(
    spark, tmp_path, split_into, line_end, split_bytes
):
    split_into(split_bytes)
    records = list(itertools.product(EDGE_CASE_STRINGS, repeat=2))
    with (tmp_path / "other.csv").open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([("a", "b"), *records])
    expected = [tuple(field or None for field in record) for record in records]
    assert_rows_equal(rows(scan_csv(spark, str(tmp_path), ["a", "b"])), expected)


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "plain.csv": "a,b\n1,2\na,b\n",
        "swapped [v2] 100%.csv": 'note,"b",a\nx,"4\n4",3\n',
        "marked.csv": "\N{BYTE ORDER MARK}a\n5\n",
        "ragged.csv": "\na,b\n6\n7,8,9\n",
        "header-only.csv": "b,a\n",
        "empty.csv": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content, encoding="utf-8")
    expected = [
        ("1", "2"),
        ("a", "b"),
        ("3", "4\n4"),
        ("5", None),
        ("6", None),
        ("7", "8"),
    ]
    assert_rows_equal(rows(scan_csv(spark, str(tmp_path), ["a", "b"])), expected)


@pytest.mark.parametrize("line_end", ["\r\n", "\r"])
@pytest.mark.parametrize("text", ['x,"y"', 'three\r\n"b,a"\nlines'])
def test_large_file_is_split_across_partitions(
    spark, configure, tmp_path, text, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "15000"})
    records = [("b", "a"), *((text if n % 3 else None, str(n)) for n in range(9000))]
    with (tmp_path / "large.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([("b", "a"), *records])
    scanned_df = scan_csv(spark, str(tmp_path / "large.csv"), ["b", "a"])
    partition_counts = (
        scanned_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) >= 8
        and max(count for _, count in partition_counts) < len(records) / 6
    )
    assert_rows_equal(rows(scanned_df), records)


@pytest.mark.parametrize("content", ['a,b\n1,"open\n2,3\n', 'a,"b\n1,2\n'])
def test_unclosed_quote_raises_error(spark, tmp_path, content):
    (tmp_path / "open.csv").write_text(content)
    with pytest.raises(MalformedCsv, match="open.csv ends inside"):
        scan_csv(spark, str(tmp_path), ["a", "b"])


def test_delivery_with_mixed_line_endings_preserves_all_records(spark, tmp_path):
    contents = {
        "users": 'user_id,first_name\r\n1,"a\nb"\n2,"a\rb"\r 3 ,"a\r\nb"\r\n\r\n4,',
        "transactions": "amount,transaction_id\r\n1,t\r1,t\n",
        "app_events": "event_id\r\n",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    users = [[" 3 ", "a\r\nb"], ["1", "a\nb"], ["2", "a\rb"], ["4", ""]]
    assert rows(read_delivery_records(spark, str(tmp_path))) == [
        *[("transactions", ["t", "", "", "1", "", "", ""])] * 2,
        *(("users", [*fields, "", "", "", ""]) for fields in users),
    ]
