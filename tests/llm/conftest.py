"""Tables of odd rows, and of no rows, for the corpus queries. All is made up for the tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.frames import arrow_table
from tests.llm.texts import replace_words, random_text

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        table = arrow_table(rows_by_table.get(name, []), StructType.fromDDL(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("no_texts"), {})


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    base_text = random_text(1, 200)
    benchmark_text = random_text(2, 15)
    documents = [
        (1, base_text, "en", "a", 9),
        (1, base_text, "en", "a", 9),
        (2, base_text.replace(" ", " \n"), None, None, None),
        (3, replace_words(base_text, 0, 1), "en", "a", 9),
        (4, f"{random_text(3, 30)} {benchmark_text.upper()}", "fr", "b", -1),
        (4, random_text(4, 40), "fr", "b", 0),
        (5, None, "en", "a", 0),
        (6, "", "de", "", 0),
        (7, random_text(5, 150_000), "en", "a", 1 << 40),
        (None, random_text(6, 20), "en", "a", 1),
        (None, None, None, None, None),
    ]
    tables = {
        "documents": documents,
        "labels": [
            (1, 1, 0),
            (1, 1, 0),
            (3, 1, None),
            (4, None, 1),
            (None, 0, 0),
            (99, 0, 0),
        ],
        "benchmark": [
            (10, benchmark_text),
            (9, benchmark_text),
            (9, benchmark_text),
            (None, None),
            (3, ""),
        ],
        "pages": [
            (1, None, None),
            (None, "", ""),
            (2, "http://a.org/", "<p>x"),
            (2, "://", "<"),
        ],
        "conversations": [
            (None, None, None, None),
            (1, 0, "user", ""),
            (1, 0, "user", ""),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("odd_texts"), tables)
