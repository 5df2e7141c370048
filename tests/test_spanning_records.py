"""Records that span lines, in files of many thousand lines. The files are made up for the tests."""

import csv
import random

import pytest

from starmart.sources import spanning_records
from starmart.sources.csv_exports import read_exports
from tests.costs import measured


def write_export(export_dir, rows) -> int:
    with open(export_dir / "a.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([["region", "category"], *rows])
        return file.tell()


def read_export(spark, export_dir) -> list[tuple]:
    records_df = read_exports(spark, str(export_dir), multi_line=True)
    rows = records_df.select("source_seq", "record_no", "region", "category").collect()
    return [row[1:] for row in sorted(rows)]


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (rng.randbytes(100).hex(), "a, b" if n % 100 else "a\n\nb")
        for n in range(10_000)
    ]
    file_size = write_export(tmp_path, rows)
    with measured(spark) as metrics:
        actual = read_export(spark, tmp_path)
    assert actual == [(n, *row) for n, row in enumerate(rows, 1)]
    assert 0 < metrics.shuffled < file_size / 10


@pytest.mark.parametrize("broadcast_pages", [0, 1_000])
def test_reads_records_across_word_page_and_split_boundaries(
    spark, tmp_path, configure, monkeypatch, broadcast_pages
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "30k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    monkeypatch.setattr(spanning_records, "MAX_BROADCAST_PAGES", broadcast_pages)
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('ab ,"\n\n', k=6)) for _ in range(2)] for _ in range(5_000)
    ]
    rows[900][0] = "1,looks like a record\n\n" * 1_500
    write_export(tmp_path, rows)
    assert read_export(spark, tmp_path) == [(n, *row) for n, row in enumerate(rows, 1)]
