"""Reading and checking CSV exports. The files and their faults are made up for the tests."""

import csv
import gzip
import io
import random

import pytest

from starmart.quality.exports import infer_schema, validate_files
from starmart.schemas import RAW_RECORDS, SALES_COLUMNS
from starmart.session import build_session
from starmart.sources import multiline_csv
from starmart.sources.csv_exports import list_files, read_exports, read_lines
from tests.comparison import assert_same_rows
from tests.frames import make_df

HEADER = ",".join(SALES_COLUMNS)


def write_files(folder, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "a.csv": '\ufeff"region",till,order_id\n" N, ""x"" \\",T1,1\n\n  \nNA,T2\nS,T3,2,surplus\n',
        "b +%20é.csv": '\n \n\ufefforder_id,region\r\n"",#1\r\norder_id,region\r\n,\r\n\t',
        "c.csv": "order_id\n",
    }
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b"Region,order_id\nW,4\n"))
    records_df = read_exports(spark, write_files(tmp_path, files)).orderBy("source_seq")
    assert_same_rows(
        records_df.select(
            "file_name", "record_no", "order_id", "region", "category"
        ).collect(),
        [
            ("a.csv", 1, "1", ' N, "x" \\', None),
            ("a.csv", 2, None, None, None),
            ("a.csv", 3, "2", "S", None),
            ("b +%20é.csv", 1, None, "#1", None),
            ("b +%20é.csv", 2, "order_id", "region", None),
            ("b +%20é.csv", 3, None, None, None),
            ("b +%20é.csv", 4, "\t", None, None),
            ("d.csv.gz", 1, "4", None, None),
        ],
        ordered=True,
    )


@pytest.mark.usefixtures("as_if_large")
def test_record_order_is_preserved_across_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    sizes = {"a.csv": 5, "b.csv": 400, "c.csv": 3, "d.csv": 70}
    files = {
        name: "\n" * size
        + "order_id\n"
        + "".join(f"{n}\n\n" for n in range(1, size + 1))
        for name, size in sizes.items()
    }
    records_df = read_exports(spark, write_files(tmp_path, files)).orderBy("source_seq")
    expected = [
        (name, n, str(n)) for name, size in sizes.items() for n in range(1, size + 1)
    ]
    actual = records_df.select("file_name", "record_no", "order_id").collect()
    assert_same_rows(actual, expected, ordered=True)


@pytest.mark.usefixtures("as_if_large")
def test_lines_are_not_materialised_or_shuffled(spark, tmp_path, capsys, configure):
    folder = write_files(
        tmp_path, {"a.csv": "order_id\n" + "\n".join(map(str, range(1, 5_000)))}
    )
    records_df = read_exports(spark, folder)
    records_df.explain()
    plan = capsys.readouterr().out
    assert "FileScan text" in plan and "Exchange hashpartitioning" not in plan
    # Simulate executors being added or removed after the lines were counted.
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3k",
            "spark.sql.files.minPartitionNum": "50",
        }
    )
    assert (
        records_df.filter("record_no = int(order_id)").count()
        == records_df.count()
        == 4_999
    )


def test_reads_exports_when_session_is_reused_with_different_settings(spark, tmp_path):
    session = build_session(settings={"spark.task.maxFailures": "7"})
    assert (
        read_exports(session, write_files(tmp_path, {"a.csv": "order_id\n1"})).count()
        == 1
    )


def test_reads_hidden_exports_and_skips_marker_files(spark, tmp_path):
    names = [".a.csv", "_b.csv", "c.csv"]
    markers = dict.fromkeys(["_SUCCESS", ".d.csv.tmp"], "x\n1")
    folder = write_files(tmp_path, markers | dict.fromkeys(names, "order_id\n1"))
    records_df = read_exports(spark, folder).orderBy("source_seq")
    assert [row.file_name for row in records_df.collect()] == names
    assert sorted(row.file_name for row in list_files(spark, folder).collect()) == names
    assert read_exports(spark, f"{folder}/_b.csv").count() == 1


@pytest.mark.usefixtures("as_if_large")
def test_multiline_records_across_splits_match_csv_module(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng, buffer = random.Random(0), io.StringIO()
    rows = [
        ["".join(rng.choices('ab ,"\n\n', k=6)) for _ in range(2)] for _ in range(200)
    ]
    rows[90][0] = "1,looks like a record\n\n" * 60
    csv.writer(buffer, lineterminator="\n\n").writerows([["region", "category"], *rows])
    folder = write_files(
        tmp_path, {"a.csv": buffer.getvalue(), "b.csv": 'category\n5" disk\nlast'}
    )
    records_df = read_exports(spark, folder, multi_line=True).orderBy("source_seq")
    assert_same_rows(
        records_df.select("record_no", "region", "category").collect(),
        [
            *((n, *row) for n, row in enumerate(rows, 1)),
            (1, None, '5" disk'),
            (2, None, "last"),
        ],
        ordered=True,
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_unclosed_quote_is_counted_without_losing_records(spark, tmp_path, multi_line):
    folder = write_files(
        tmp_path, {"a.csv": 'order_id,region\n1,"North\n2,South\n3,East\n'}
    )
    lines = read_lines(spark, folder, multi_line)
    result = validate_files(list_files(spark, folder), lines).first()
    assert (result.records, result.unclosed_quotes) == (3, 1)


def test_validation_returns_one_result_per_file(spark, tmp_path):
    files = {
        "blank.csv": "\n  \n",
        "empty.csv": "",
        "header.csv": f"{HEADER}\n",
        "ids.csv": f"{HEADER}\n7.5,2024-01-01,,,,,1,\nX,never,,,,,1,\nNA,2024-01-01,,,,,1,\n",
        "long.csv": f"{HEADER}\n1,,,,,,,,\n",
        "narrow.csv": "order_id,till\n1,2\n",
        "short.csv": f'{HEADER}\n1,"a,b,c,d,e,f,g,h"\n{HEADER}\n',
    }
    folder = write_files(tmp_path, files)
    results_df = validate_files(list_files(spark, folder), read_lines(spark, folder))
    assert_same_rows(
        results_df.drop("unclosed_quotes").collect(),
        [
            ("blank.csv", 0, 0, 0, 8, 0, False),
            ("empty.csv", 0, 0, 0, 8, 0, False),
            ("header.csv", 0, 0, 0, 0, 0, True),
            ("ids.csv", 3, 0, 0, 0, 1, False),
            ("long.csv", 1, 0, 1, 0, 0, False),
            ("narrow.csv", 1, 0, 0, 7, 0, False),
            ("short.csv", 2, 1, 0, 0, 0, True),
        ],
    )


def test_infers_schema_per_file_despite_some_malformed_values(spark, tmp_path):
    files = {
        "a.csv": "id,day,price,note\n"
        + "1,2024-01-31,2.5,\n" * 19
        + "TMP,31/01/2024,3,NA\n",
        "b.csv": "day,id\n31/01/2024,1\n01/02/2024,x\n",
        "c.csv": "day\n",
    }
    assert_same_rows(
        infer_schema(read_lines(spark, write_files(tmp_path, files))).collect(),
        [
            ("a.csv", 1, "id", "bigint", None, 20, 0, 1),
            ("a.csv", 2, "day", "date", "yyyy-MM-dd", 20, 0, 1),
            ("a.csv", 3, "price", "decimal", None, 20, 0, 0),
            ("a.csv", 4, "note", "string", None, 0, 20, 0),
            ("b.csv", 1, "day", "date", "dd/MM/yyyy", 2, 0, 0),
            ("b.csv", 2, "id", "string", None, 2, 0, 0),
            ("c.csv", 1, "day", "string", None, 0, 0, 0),
        ],
    )


def test_multiline_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        " a ",
        '"',
        '""',
        "\\",
        'a\\"b,\\',
        "\n",
        "a\n\nb\n",
        "\t",
        "#",
        "e\u0301",
        'a\0"b',
    ]
    rows = [
        (seq, *[text] * 8) for seq, text in enumerate([*texts, "x\n" * 50_000, None])
    ]
    folder = str(tmp_path / "records")
    multiline_csv.write_records(
        make_df(spark, rows, RAW_RECORDS), folder, records_per_file=1
    )
    assert_same_rows(multiline_csv.read_records(spark, folder).collect(), rows)
